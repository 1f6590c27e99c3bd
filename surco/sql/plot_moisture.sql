WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_dispositivo, contador_mensajes, fecha_hora ORDER BY id_medicion) AS rn_ FROM medicion) WHERE rn_ = 1),
recent AS (SELECT id_dispositivo, TRY_CAST(TRIM(regexp_extract_all(valores_medidos, '"humedad_suelo"\s*:\s*("[^"]*"|[^,}\s]+)', 1)[-1], '"') AS DECIMAL(18,6)) AS h FROM r WHERE fecha_hora >= TIMESTAMPTZ '2025-11-30 00:00:00+00' - INTERVAL 7 DAY),
places AS (SELECT i.id_dispositivo, l.id_lote, l.nombre AS lote
           FROM instalacion_dispositivo i JOIN sector s ON s.id_sector = i.id_sector JOIN lote l ON l.id_lote = s.id_lote
           WHERE i.fecha_fin IS NULL AND i.id_sector IS NOT NULL)
SELECT p.id_lote, p.lote, CAST(CASE WHEN COUNT(x.h) = 0 THEN NULL ELSE sign(CAST(SUM(x.h) * 1000000 AS HUGEINT)) * ((200 * abs(CAST(SUM(x.h) * 1000000 AS HUGEINT)) + COUNT(x.h) * 1000000) // (2 * COUNT(x.h) * 1000000)) / 100.0 END AS DECIMAL(18,2)) AS humedad_promedio
FROM recent x JOIN places p ON p.id_dispositivo = x.id_dispositivo
GROUP BY p.id_lote, p.lote
ORDER BY humedad_promedio ASC NULLS LAST, p.id_lote
