WITH inst AS (SELECT DISTINCT id_dispositivo FROM instalacion_dispositivo WHERE fecha_fin IS NULL),
d AS (SELECT id_dispositivo, lower(trim(estado_operativo)) AS eo, lower(trim(estado_comunicacion)) AS ec,
             id_dispositivo IN (SELECT id_dispositivo FROM inst) AS installed FROM dispositivo)
SELECT 'on_not_installed' AS regla, 'dispositivo' AS tabla, CAST(id_dispositivo AS VARCHAR) AS clave, '' AS detalle FROM d WHERE eo = 'on' AND NOT installed
UNION ALL SELECT 'connected_off', 'dispositivo', CAST(id_dispositivo AS VARCHAR), '' FROM d WHERE ec = 'connected' AND eo = 'off'
UNION ALL SELECT 'connected_not_installed', 'dispositivo', CAST(id_dispositivo AS VARCHAR), '' FROM d WHERE ec = 'connected' AND NOT installed
