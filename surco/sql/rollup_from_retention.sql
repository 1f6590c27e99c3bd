WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_dispositivo, contador_mensajes, fecha_hora ORDER BY id_medicion) AS rn_ FROM medicion) WHERE rn_ = 1),
k AS (SELECT DISTINCT id_medicion, id_dispositivo, fecha_hora, valores_medidos, unnest(json_keys(valores_medidos)) AS clave
      FROM r WHERE json_valid(valores_medidos)),
v AS (SELECT id_dispositivo, date_trunc('day', fecha_hora) AS bucket, clave, TRY_CAST(TRIM(regexp_extract_all(valores_medidos, '"' || clave || '"\s*:\s*("[^"]*"|[^,}\s]+)', 1)[-1], '"') AS DECIMAL(18,6)) AS x FROM k)
SELECT id_dispositivo, bucket, clave, CAST(COUNT(x) AS BIGINT) AS n, CAST(SUM(x) AS DECIMAL(38,6)) AS suma,
       MIN(x) AS minimo, MAX(x) AS maximo
FROM v WHERE x IS NOT NULL GROUP BY id_dispositivo, bucket, clave
