WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_dispositivo, contador_mensajes, fecha_hora ORDER BY id_medicion) AS rn_ FROM medicion) WHERE rn_ = 1),
v AS (SELECT id_dispositivo, CAST(timezone('UTC', fecha_hora) AS DATE) AS dia, TRY_CAST(TRIM(regexp_extract_all(valores_medidos, '"temperatura"\s*:\s*("[^"]*"|[^,}\s]+)', 1)[-1], '"') AS DECIMAL(18,6)) AS t FROM r),
d AS (SELECT id_dispositivo, dia, MIN(t) AS tmin, MAX(t) AS tmax FROM v WHERE t IS NOT NULL GROUP BY 1, 2),
g AS (SELECT *, greatest(0.0, (CAST(tmax AS DOUBLE) + CAST(tmin AS DOUBLE)) / 2 - 10.0) AS gdd FROM d)
SELECT id_dispositivo, dia, tmin, tmax, gdd,
       SUM(gdd) OVER (PARTITION BY id_dispositivo ORDER BY dia ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS acumulado
FROM g
