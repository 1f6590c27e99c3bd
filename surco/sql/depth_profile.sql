WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_dispositivo, contador_mensajes, fecha_hora ORDER BY id_medicion) AS rn_ FROM medicion) WHERE rn_ = 1),
k AS (SELECT DISTINCT id_medicion, id_dispositivo, fecha_hora, valores_medidos,
             unnest(regexp_extract_all(valores_medidos, '"(humedad_n[1-9][0-9]*)"\s*:', 1)) AS clave FROM r)
SELECT id_medicion, id_dispositivo, fecha_hora, CAST(substr(clave, 10) AS INTEGER) AS nivel, TRY_CAST(TRIM(regexp_extract_all(valores_medidos, '"' || clave || '"\s*:\s*("[^"]*"|[^,}\s]+)', 1)[-1], '"') AS DECIMAL(18,6)) AS humedad
FROM k WHERE TRY_CAST(TRIM(regexp_extract_all(valores_medidos, '"' || clave || '"\s*:\s*("[^"]*"|[^,}\s]+)', 1)[-1], '"') AS DECIMAL(18,6)) IS NOT NULL
