SELECT 'foreign_key' AS regla, 'lote' AS tabla, CAST(c.id_lote AS VARCHAR) AS clave, 'id_campo->campo' AS detalle FROM lote c WHERE c.id_campo IS NOT NULL AND NOT EXISTS (SELECT 1 FROM campo p WHERE p.id_campo = c.id_campo)
UNION ALL
SELECT 'foreign_key' AS regla, 'pivote' AS tabla, CAST(c.id_pivote AS VARCHAR) AS clave, 'id_campo->campo' AS detalle FROM pivote c WHERE c.id_campo IS NOT NULL AND NOT EXISTS (SELECT 1 FROM campo p WHERE p.id_campo = c.id_campo)
UNION ALL
SELECT 'foreign_key' AS regla, 'instalacion_dispositivo' AS tabla, CAST(c.id_instalacion AS VARCHAR) AS clave, 'id_campo->campo' AS detalle FROM instalacion_dispositivo c WHERE c.id_campo IS NOT NULL AND NOT EXISTS (SELECT 1 FROM campo p WHERE p.id_campo = c.id_campo)
UNION ALL
SELECT 'foreign_key' AS regla, 'sector' AS tabla, CAST(c.id_sector AS VARCHAR) AS clave, 'id_lote->lote' AS detalle FROM sector c WHERE c.id_lote IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lote p WHERE p.id_lote = c.id_lote)
UNION ALL
SELECT 'foreign_key' AS regla, 'asignacion_pivote' AS tabla, CAST(c.id_asignacion AS VARCHAR) AS clave, 'id_lote->lote' AS detalle FROM asignacion_pivote c WHERE c.id_lote IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lote p WHERE p.id_lote = c.id_lote)
UNION ALL
SELECT 'foreign_key' AS regla, 'instalacion_dispositivo' AS tabla, CAST(c.id_instalacion AS VARCHAR) AS clave, 'id_sector->sector' AS detalle FROM instalacion_dispositivo c WHERE c.id_sector IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sector p WHERE p.id_sector = c.id_sector)
UNION ALL
SELECT 'foreign_key' AS regla, 'asignacion_pivote' AS tabla, CAST(c.id_asignacion AS VARCHAR) AS clave, 'id_pivote->pivote' AS detalle FROM asignacion_pivote c WHERE c.id_pivote IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pivote p WHERE p.id_pivote = c.id_pivote)
UNION ALL
SELECT 'foreign_key' AS regla, 'instalacion_dispositivo' AS tabla, CAST(c.id_instalacion AS VARCHAR) AS clave, 'id_pivote->pivote' AS detalle FROM instalacion_dispositivo c WHERE c.id_pivote IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pivote p WHERE p.id_pivote = c.id_pivote)
UNION ALL
SELECT 'foreign_key' AS regla, 'instalacion_dispositivo' AS tabla, CAST(c.id_instalacion AS VARCHAR) AS clave, 'id_dispositivo->dispositivo' AS detalle FROM instalacion_dispositivo c WHERE c.id_dispositivo IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dispositivo p WHERE p.id_dispositivo = c.id_dispositivo)
UNION ALL
SELECT 'foreign_key' AS regla, 'medicion' AS tabla, CAST(c.id_medicion AS VARCHAR) AS clave, 'id_dispositivo->dispositivo' AS detalle FROM medicion c WHERE c.id_dispositivo IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dispositivo p WHERE p.id_dispositivo = c.id_dispositivo)
UNION ALL
SELECT 'foreign_key', 'usuario', CAST(id_usuario AS VARCHAR), 'campos->campo' FROM (SELECT id_usuario, unnest(campos) AS e FROM usuario) WHERE e IS NOT NULL AND e NOT IN (SELECT id_campo FROM campo WHERE id_campo IS NOT NULL)
