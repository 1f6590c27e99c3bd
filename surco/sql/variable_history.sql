WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_dispositivo, contador_mensajes, fecha_hora ORDER BY id_medicion) AS rn_ FROM medicion) WHERE rn_ = 1)
SELECT id_dispositivo, fecha_hora, id_medicion, TRY_CAST(TRIM(regexp_extract_all(valores_medidos, '"humedad_suelo"\s*:\s*("[^"]*"|[^,}\s]+)', 1)[-1], '"') AS DECIMAL(18,6)) AS valor FROM r
WHERE fecha_hora >= TIMESTAMPTZ '2025-11-01 00:00:00+00' AND fecha_hora < TIMESTAMPTZ '2025-11-08 00:00:00+00'
  AND TRY_CAST(TRIM(regexp_extract_all(valores_medidos, '"humedad_suelo"\s*:\s*("[^"]*"|[^,}\s]+)', 1)[-1], '"') AS DECIMAL(18,6)) IS NOT NULL
