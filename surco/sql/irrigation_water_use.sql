WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_dispositivo, contador_mensajes, fecha_hora ORDER BY id_medicion) AS rn_ FROM medicion) WHERE rn_ = 1),
v AS (SELECT id_medicion, id_dispositivo, fecha_hora, TRY_CAST(TRIM(regexp_extract_all(valores_medidos, '"caudal"\s*:\s*("[^"]*"|[^,}\s]+)', 1)[-1], '"') AS DECIMAL(18,6)) AS q FROM r),
s AS (SELECT id_dispositivo, q, fecha_hora AS a, lead(fecha_hora) OVER (PARTITION BY id_dispositivo ORDER BY fecha_hora, id_medicion) AS b FROM v WHERE q IS NOT NULL),
i AS (SELECT id_dispositivo, id_pivote, fecha_inicio AS a, coalesce(fecha_fin, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS b FROM instalacion_dispositivo WHERE id_pivote IS NOT NULL),
cuts AS (SELECT DISTINCT id_dispositivo, id_pivote, unnest([a, b]) AS c FROM i),
parts AS (SELECT id_dispositivo, id_pivote, c AS a, lead(c) OVER (PARTITION BY id_dispositivo, id_pivote ORDER BY c) AS b FROM cuts),
mounted AS (SELECT * FROM parts p WHERE EXISTS (SELECT 1 FROM i WHERE i.id_dispositivo = p.id_dispositivo AND i.id_pivote = p.id_pivote AND i.a <= p.a AND p.b <= i.b)),
w AS (SELECT g.id_asignacion, s.id_dispositivo, s.q, epoch_us(least(s.b, m.b, coalesce(g.fecha_fin, s.b))) - epoch_us(greatest(s.a, m.a, g.fecha_inicio)) AS us
      FROM asignacion_pivote g JOIN mounted m ON m.id_pivote = g.id_pivote
      JOIN s ON s.id_dispositivo = m.id_dispositivo AND s.b - s.a <= INTERVAL 2 HOUR AND s.a < m.b AND m.a < s.b)
SELECT g.id_asignacion, g.id_lote, g.id_pivote, coalesce(sum(CAST(w.q AS DOUBLE) * w.us) / 3.6e9, 0) AS litros,
       coalesce(sum(w.us) / 3.6e9, 0) AS horas, count(DISTINCT w.id_dispositivo) AS medidores
FROM asignacion_pivote g LEFT JOIN w ON w.id_asignacion = g.id_asignacion AND w.us > 0
GROUP BY ALL
