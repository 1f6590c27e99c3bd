WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_dispositivo, contador_mensajes, fecha_hora ORDER BY id_medicion) AS rn_ FROM medicion) WHERE rn_ = 1),
v AS (SELECT id_medicion, id_dispositivo, fecha_hora, TRY_CAST(TRIM(regexp_extract_all(valores_medidos, '"humedad_suelo"\s*:\s*("[^"]*"|[^,}\s]+)', 1)[-1], '"') AS DECIMAL(18,6)) AS h FROM r
      WHERE id_dispositivo IN (SELECT id_dispositivo FROM dispositivo)),
ps AS (SELECT DISTINCT v.id_medicion, v.fecha_hora, v.h, s.id_sector, l.id_lote FROM v
       JOIN instalacion_dispositivo i ON i.id_dispositivo = v.id_dispositivo AND v.fecha_hora >= i.fecha_inicio
            AND (i.fecha_fin IS NULL OR v.fecha_hora < i.fecha_fin)
       JOIN sector s ON s.id_sector = i.id_sector JOIN lote l ON l.id_lote = s.id_lote WHERE v.h IS NOT NULL),
latest AS (SELECT id_lote, id_asignacion, fecha_inicio AS inicio, fecha_fin AS fin FROM (
           SELECT *, row_number() OVER (PARTITION BY id_lote ORDER BY fecha_inicio DESC, id_asignacion DESC) AS k_
           FROM asignacion_pivote) WHERE k_ = 1),
pl AS (SELECT DISTINCT id_medicion, fecha_hora, h, id_lote FROM ps)
SELECT la.id_lote, la.inicio,
       CAST(AVG(pl.h) FILTER (WHERE pl.fecha_hora >= la.inicio - INTERVAL 24 HOUR AND pl.fecha_hora < la.inicio) AS DOUBLE) AS antes,
       CAST(AVG(pl.h) FILTER (WHERE pl.fecha_hora >= la.inicio AND pl.fecha_hora < la.inicio + INTERVAL 24 HOUR) AS DOUBLE) AS despues,
       CAST(AVG(pl.h) FILTER (WHERE pl.fecha_hora >= la.inicio AND pl.fecha_hora < la.inicio + INTERVAL 24 HOUR) AS DOUBLE)
         - CAST(AVG(pl.h) FILTER (WHERE pl.fecha_hora >= la.inicio - INTERVAL 24 HOUR AND pl.fecha_hora < la.inicio) AS DOUBLE) AS diferencia
FROM latest la LEFT JOIN pl ON pl.id_lote = la.id_lote
GROUP BY la.id_lote, la.inicio
