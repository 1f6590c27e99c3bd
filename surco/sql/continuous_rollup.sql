WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_dispositivo, contador_mensajes, fecha_hora ORDER BY id_medicion) AS rn_ FROM medicion) WHERE rn_ = 1)
SELECT id_dispositivo, date_trunc('hour', fecha_hora) AS hora,
       CAST(AVG(TRY_CAST(TRIM(regexp_extract_all(valores_medidos, '"humedad_suelo"\s*:\s*("[^"]*"|[^,}\s]+)', 1)[-1], '"') AS DECIMAL(18,6))) AS DOUBLE) AS humedad_promedio,
       CAST(AVG(TRY_CAST(TRIM(regexp_extract_all(valores_medidos, '"temperatura_suelo"\s*:\s*("[^"]*"|[^,}\s]+)', 1)[-1], '"') AS DECIMAL(18,6))) AS DOUBLE) AS temp_promedio,
       CAST(AVG(TRY_CAST(TRIM(regexp_extract_all(valores_medidos, '"caudal"\s*:\s*("[^"]*"|[^,}\s]+)', 1)[-1], '"') AS DECIMAL(18,6))) AS DOUBLE) AS caudal_promedio
FROM r GROUP BY id_dispositivo, date_trunc('hour', fecha_hora)
