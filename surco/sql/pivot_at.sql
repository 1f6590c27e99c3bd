SELECT a.id_lote, l.nombre AS lote, a.id_pivote, a.id_asignacion
FROM asignacion_pivote a JOIN lote l ON l.id_lote = a.id_lote
WHERE a.fecha_inicio <= TIMESTAMPTZ '2025-11-15 12:00:00+00'
  AND (a.fecha_fin IS NULL OR TIMESTAMPTZ '2025-11-15 12:00:00+00' < a.fecha_fin)
