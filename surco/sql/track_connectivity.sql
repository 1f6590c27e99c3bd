WITH t AS (SELECT DISTINCT id_dispositivo, fecha_hora FROM medicion WHERE id_dispositivo IN (SELECT id_dispositivo FROM dispositivo)),
g AS (SELECT *, CASE WHEN lag(fecha_hora) OVER w IS NULL OR epoch_us(fecha_hora) - epoch_us(lag(fecha_hora) OVER w) > 7200000000
                     THEN 1 ELSE 0 END AS st FROM t WINDOW w AS (PARTITION BY id_dispositivo ORDER BY fecha_hora)),
s AS (SELECT *, SUM(st) OVER (PARTITION BY id_dispositivo ORDER BY fecha_hora ROWS UNBOUNDED PRECEDING) AS sid FROM g),
ss AS (SELECT id_dispositivo, sid, MIN(fecha_hora) AS inicio, MAX(fecha_hora) AS fin, COUNT(*) AS lecturas FROM s GROUP BY 1, 2),
mx AS (SELECT id_dispositivo, MAX(sid) AS m FROM ss GROUP BY 1)
SELECT ss.id_dispositivo, ss.inicio, ss.fin, CAST(ss.lecturas AS BIGINT) AS lecturas,
       CASE WHEN ss.sid = mx.m AND ss.fin >= TIMESTAMPTZ '2025-11-30 00:00:00+00' - INTERVAL 2 HOUR THEN 'connected' ELSE 'disconnected' END AS estado
FROM ss JOIN mx ON mx.id_dispositivo = ss.id_dispositivo
