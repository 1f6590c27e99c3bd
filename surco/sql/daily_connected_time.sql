WITH t AS (SELECT DISTINCT id_dispositivo, fecha_hora FROM medicion WHERE id_dispositivo IN (SELECT id_dispositivo FROM dispositivo)),
g AS (SELECT *, CASE WHEN lag(fecha_hora) OVER w IS NULL OR epoch_us(fecha_hora) - epoch_us(lag(fecha_hora) OVER w) > 7200000000
                     THEN 1 ELSE 0 END AS st FROM t WINDOW w AS (PARTITION BY id_dispositivo ORDER BY fecha_hora)),
s AS (SELECT *, SUM(st) OVER (PARTITION BY id_dispositivo ORDER BY fecha_hora ROWS UNBOUNDED PRECEDING) AS sid FROM g),
ss AS (SELECT id_dispositivo, sid, MIN(fecha_hora) AS inicio, MAX(fecha_hora) AS fin FROM s GROUP BY 1, 2),
d AS (SELECT id_dispositivo, inicio, fin,
             CAST(unnest(generate_series(CAST(CAST(inicio AS DATE) AS TIMESTAMP), CAST(CAST(fin AS DATE) AS TIMESTAMP),
                                         INTERVAL 1 DAY)) AS DATE) AS dia
      FROM ss),
c AS (SELECT id_dispositivo, dia,
             epoch_us(LEAST(fin, CAST(dia + INTERVAL 1 DAY AS TIMESTAMPTZ))) - epoch_us(GREATEST(inicio, CAST(dia AS TIMESTAMPTZ))) AS us
      FROM d)
SELECT id_dispositivo, dia, CAST(COUNT(*) AS BIGINT) AS sesiones, SUM(us) / 1e6 AS segundos_conectado,
       SUM(us) / 1e6 / 86400.0 AS fraccion_dia
FROM c GROUP BY id_dispositivo, dia
