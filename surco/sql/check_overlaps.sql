SELECT 'overlap_device' AS regla, 'instalacion_dispositivo' AS tabla, CAST(a.id_instalacion AS VARCHAR) || '|' || CAST(b.id_instalacion AS VARCHAR) AS clave, CAST(a.id_dispositivo AS VARCHAR) AS detalle FROM instalacion_dispositivo a JOIN instalacion_dispositivo b ON a.id_dispositivo = b.id_dispositivo AND a.id_instalacion < b.id_instalacion WHERE (b.fecha_fin IS NULL OR a.fecha_inicio < b.fecha_fin) AND (a.fecha_fin IS NULL OR b.fecha_inicio < a.fecha_fin)
UNION ALL
SELECT 'overlap_pivot' AS regla, 'asignacion_pivote' AS tabla, CAST(a.id_asignacion AS VARCHAR) || '|' || CAST(b.id_asignacion AS VARCHAR) AS clave, CAST(a.id_pivote AS VARCHAR) AS detalle FROM asignacion_pivote a JOIN asignacion_pivote b ON a.id_pivote = b.id_pivote AND a.id_asignacion < b.id_asignacion WHERE (b.fecha_fin IS NULL OR a.fecha_inicio < b.fecha_fin) AND (a.fecha_fin IS NULL OR b.fecha_inicio < a.fecha_fin)
UNION ALL
SELECT 'overlap_plot' AS regla, 'asignacion_pivote' AS tabla, CAST(a.id_asignacion AS VARCHAR) || '|' || CAST(b.id_asignacion AS VARCHAR) AS clave, CAST(a.id_lote AS VARCHAR) AS detalle FROM asignacion_pivote a JOIN asignacion_pivote b ON a.id_lote = b.id_lote AND a.id_asignacion < b.id_asignacion WHERE (b.fecha_fin IS NULL OR a.fecha_inicio < b.fecha_fin) AND (a.fecha_fin IS NULL OR b.fecha_inicio < a.fecha_fin)
