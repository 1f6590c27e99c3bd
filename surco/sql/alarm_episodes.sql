WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_dispositivo, contador_mensajes, fecha_hora ORDER BY id_medicion) AS rn_ FROM medicion) WHERE rn_ = 1),
rules AS (SELECT * FROM regla_alarma WHERE habilitada),
bound AS (SELECT r.id_medicion, r.id_dispositivo, r.fecha_hora, r.valores_medidos, ru.*
          FROM r JOIN dispositivo d ON d.id_dispositivo = r.id_dispositivo
          JOIN rules ru ON ru.id_tipo IS NULL OR ru.id_tipo = d.id_tipo),
valued AS (SELECT *, TRY_CAST(TRIM(regexp_extract_all(valores_medidos, '"' || clave_json || '"\s*:\s*("[^"]*"|[^,}\s]+)', 1)[-1], '"') AS DECIMAL(18,6)) AS valor_detectado FROM bound),
events AS (SELECT id_medicion, id_regla, id_dispositivo, fecha_hora, valor_detectado, descripcion, clave_json,
                  umbral_inferior, umbral_superior FROM valued
           WHERE valor_detectado < umbral_inferior OR valor_detectado > umbral_superior),
e AS (SELECT DISTINCT id_medicion, id_regla, id_dispositivo, fecha_hora, valor_detectado FROM events),
g AS (SELECT *, CASE WHEN lag(fecha_hora) OVER w IS NULL
                       OR epoch_us(fecha_hora) - epoch_us(lag(fecha_hora) OVER w) > 3600000000 THEN 1 ELSE 0 END AS st
      FROM e WINDOW w AS (PARTITION BY id_dispositivo, id_regla ORDER BY fecha_hora, id_medicion)),
s AS (SELECT *, SUM(st) OVER (PARTITION BY id_dispositivo, id_regla ORDER BY fecha_hora, id_medicion
                              ROWS UNBOUNDED PRECEDING) AS ep FROM g)
SELECT id_dispositivo, id_regla, MIN(fecha_hora) AS inicio, MAX(fecha_hora) AS fin, CAST(COUNT(*) AS BIGINT) AS eventos,
       MIN(valor_detectado) AS valor_min, MAX(valor_detectado) AS valor_max
FROM s GROUP BY id_dispositivo, id_regla, ep
