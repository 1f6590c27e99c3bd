WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_dispositivo, contador_mensajes, fecha_hora ORDER BY id_medicion) AS rn_ FROM medicion) WHERE rn_ = 1),
latest AS (SELECT id_dispositivo, valores_medidos FROM (
   SELECT *, row_number() OVER (PARTITION BY id_dispositivo ORDER BY fecha_hora DESC, id_medicion DESC) AS k FROM r) WHERE k = 1)
SELECT x.id_dispositivo, d.tipo AS tipo_dispositivo, TRY_CAST(TRIM(regexp_extract_all(x.valores_medidos, '"bateria"\s*:\s*("[^"]*"|[^,}\s]+)', 1)[-1], '"') AS DECIMAL(18,6)) AS bateria_actual
FROM latest x JOIN dispositivo d ON d.id_dispositivo = x.id_dispositivo
WHERE TRY_CAST(TRIM(regexp_extract_all(x.valores_medidos, '"bateria"\s*:\s*("[^"]*"|[^,}\s]+)', 1)[-1], '"') AS DECIMAL(18,6)) < 20
ORDER BY bateria_actual, x.id_dispositivo
