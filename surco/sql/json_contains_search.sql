WITH x AS (SELECT *, regexp_extract_all(valores_medidos, '"caudal"\s*:\s*("[^"]*"|[^,}\s]+)', 1)[-1] AS raw_
           FROM medicion WHERE json_valid(valores_medidos))
SELECT id_medicion, id_dispositivo, fecha_hora, valores_medidos FROM x
WHERE raw_ IS NOT NULL AND NOT starts_with(raw_, '"') AND TRY_CAST(raw_ AS DOUBLE) = 0
