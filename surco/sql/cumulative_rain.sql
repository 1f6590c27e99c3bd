WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_dispositivo, contador_mensajes, fecha_hora ORDER BY id_medicion) AS rn_ FROM medicion) WHERE rn_ = 1),
v AS (SELECT id_medicion, id_dispositivo, fecha_hora, TRY_CAST(TRIM(regexp_extract_all(valores_medidos, '"precipitaciones"\s*:\s*("[^"]*"|[^,}\s]+)', 1)[-1], '"') AS DECIMAL(18,6)) AS precipitaciones FROM r)
SELECT id_medicion, id_dispositivo, fecha_hora, precipitaciones,
       CAST(SUM(precipitaciones) OVER (PARTITION BY id_dispositivo ORDER BY fecha_hora, id_medicion
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,6)) AS acumulado
FROM v WHERE precipitaciones IS NOT NULL
