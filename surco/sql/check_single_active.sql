SELECT 'single_active' AS regla, 'asignacion_pivote' AS tabla, CAST(id_pivote AS VARCHAR) AS clave, CAST(COUNT(*) AS VARCHAR) AS detalle
FROM asignacion_pivote WHERE fecha_fin IS NULL GROUP BY id_pivote HAVING COUNT(*) >= 2
UNION ALL
SELECT 'single_active', 'instalacion_dispositivo', CAST(id_dispositivo AS VARCHAR), CAST(COUNT(*) AS VARCHAR)
FROM instalacion_dispositivo WHERE fecha_fin IS NULL GROUP BY id_dispositivo HAVING COUNT(*) >= 2
