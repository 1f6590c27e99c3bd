WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_dispositivo, contador_mensajes, fecha_hora ORDER BY id_medicion) AS rn_ FROM medicion) WHERE rn_ = 1),
v AS (SELECT id_medicion, id_dispositivo, fecha_hora,
      TRY_CAST(TRIM(regexp_extract_all(valores_medidos, '"temperatura"\s*:\s*("[^"]*"|[^,}\s]+)', 1)[-1], '"') AS DECIMAL(18,6)) AS t,
      TRY_CAST(TRIM(regexp_extract_all(valores_medidos, '"humedad_relativa"\s*:\s*("[^"]*"|[^,}\s]+)', 1)[-1], '"') AS DECIMAL(18,6)) AS h,
      TRY_CAST(TRIM(regexp_extract_all(valores_medidos, '"radiacion_solar"\s*:\s*("[^"]*"|[^,}\s]+)', 1)[-1], '"') AS DECIMAL(18,6)) AS s
      FROM r WHERE id_dispositivo IN (SELECT id_dispositivo FROM dispositivo)),
p AS (SELECT DISTINCT v.*, c.id_campo FROM v
      JOIN instalacion_dispositivo i ON i.id_dispositivo = v.id_dispositivo AND v.fecha_hora >= i.fecha_inicio AND (i.fecha_fin IS NULL OR v.fecha_hora < i.fecha_fin)
      LEFT JOIN sector x ON x.id_sector = i.id_sector LEFT JOIN lote l ON l.id_lote = x.id_lote
      JOIN campo c ON c.id_campo = coalesce(l.id_campo, i.id_campo)),
d AS (SELECT id_campo, CAST(timezone('UTC', fecha_hora) AS DATE) AS dia, avg(CAST(t AS DOUBLE)) AS t, avg(CAST(h AS DOUBLE)) AS h, avg(CAST(s AS DOUBLE)) AS s FROM p GROUP BY 1, 2)
SELECT id_campo, dia, t AS temperatura, h AS humedad, s AS radiacion,
       CASE WHEN t <= 0 THEN 0 ELSE 0.31 * (CASE WHEN h < 50 THEN 1 + (50 - h) / 70 ELSE 1 END) * (0.0864 * s + 2.09) * t / (t + 15) END AS et0
FROM d WHERE t IS NOT NULL AND h IS NOT NULL AND s IS NOT NULL
