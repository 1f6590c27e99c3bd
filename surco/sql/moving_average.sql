WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_dispositivo, contador_mensajes, fecha_hora ORDER BY id_medicion) AS rn_ FROM medicion) WHERE rn_ = 1),
v AS (SELECT id_medicion, id_dispositivo, fecha_hora, TRY_CAST(TRIM(regexp_extract_all(valores_medidos, '"humedad_suelo"\s*:\s*("[^"]*"|[^,}\s]+)', 1)[-1], '"') AS DECIMAL(18,6)) AS valor FROM r)
SELECT id_medicion, id_dispositivo, fecha_hora, valor,
       CAST(AVG(valor) OVER w AS DOUBLE) AS media_movil, CAST(COUNT(valor) OVER w AS BIGINT) AS n_ventana
FROM v WHERE valor IS NOT NULL
WINDOW w AS (PARTITION BY id_dispositivo ORDER BY fecha_hora RANGE BETWEEN INTERVAL 6 HOUR PRECEDING AND CURRENT ROW)
