SELECT a.id_pivote, p.nombre AS pivote, a.id_lote, l.nombre AS lote, a.fecha_inicio, a.fecha_fin
FROM asignacion_pivote a JOIN pivote p ON p.id_pivote = a.id_pivote JOIN lote l ON l.id_lote = a.id_lote
WHERE a.fecha_fin IS NULL
ORDER BY a.id_pivote, a.fecha_inicio, a.id_lote
