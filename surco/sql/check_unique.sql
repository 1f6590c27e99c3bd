SELECT 'unique' AS regla, 'campo' AS tabla, CAST(id_campo AS VARCHAR) AS clave, 'id_campo:' || CAST(COUNT(*) AS VARCHAR) AS detalle FROM campo GROUP BY id_campo HAVING COUNT(*) > 1
UNION ALL
SELECT 'unique' AS regla, 'lote' AS tabla, CAST(id_lote AS VARCHAR) AS clave, 'id_lote:' || CAST(COUNT(*) AS VARCHAR) AS detalle FROM lote GROUP BY id_lote HAVING COUNT(*) > 1
UNION ALL
SELECT 'unique' AS regla, 'sector' AS tabla, CAST(id_sector AS VARCHAR) AS clave, 'id_sector:' || CAST(COUNT(*) AS VARCHAR) AS detalle FROM sector GROUP BY id_sector HAVING COUNT(*) > 1
UNION ALL
SELECT 'unique' AS regla, 'pivote' AS tabla, CAST(id_pivote AS VARCHAR) AS clave, 'id_pivote:' || CAST(COUNT(*) AS VARCHAR) AS detalle FROM pivote GROUP BY id_pivote HAVING COUNT(*) > 1
UNION ALL
SELECT 'unique' AS regla, 'dispositivo' AS tabla, CAST(id_dispositivo AS VARCHAR) AS clave, 'id_dispositivo:' || CAST(COUNT(*) AS VARCHAR) AS detalle FROM dispositivo GROUP BY id_dispositivo HAVING COUNT(*) > 1
UNION ALL
SELECT 'unique' AS regla, 'asignacion_pivote' AS tabla, CAST(id_asignacion AS VARCHAR) AS clave, 'id_asignacion:' || CAST(COUNT(*) AS VARCHAR) AS detalle FROM asignacion_pivote GROUP BY id_asignacion HAVING COUNT(*) > 1
UNION ALL
SELECT 'unique' AS regla, 'instalacion_dispositivo' AS tabla, CAST(id_instalacion AS VARCHAR) AS clave, 'id_instalacion:' || CAST(COUNT(*) AS VARCHAR) AS detalle FROM instalacion_dispositivo GROUP BY id_instalacion HAVING COUNT(*) > 1
UNION ALL
SELECT 'unique' AS regla, 'medicion' AS tabla, CAST(id_medicion AS VARCHAR) AS clave, 'id_medicion:' || CAST(COUNT(*) AS VARCHAR) AS detalle FROM medicion GROUP BY id_medicion HAVING COUNT(*) > 1
UNION ALL
SELECT 'unique' AS regla, 'regla_alarma' AS tabla, CAST(id_regla AS VARCHAR) AS clave, 'id_regla:' || CAST(COUNT(*) AS VARCHAR) AS detalle FROM regla_alarma GROUP BY id_regla HAVING COUNT(*) > 1
UNION ALL
SELECT 'unique' AS regla, 'usuario' AS tabla, CAST(id_usuario AS VARCHAR) AS clave, 'id_usuario:' || CAST(COUNT(*) AS VARCHAR) AS detalle FROM usuario GROUP BY id_usuario HAVING COUNT(*) > 1
UNION ALL
SELECT 'unique' AS regla, 'registro_cambios' AS tabla, CAST(id_registro AS VARCHAR) AS clave, 'id_registro:' || CAST(COUNT(*) AS VARCHAR) AS detalle FROM registro_cambios GROUP BY id_registro HAVING COUNT(*) > 1
UNION ALL
SELECT 'unique', 'medicion', CAST(id_dispositivo AS VARCHAR) || '|' || CAST(contador_mensajes AS VARCHAR) || '|' || strftime(timezone('UTC', fecha_hora), '%Y-%m-%d %H:%M:%S.%f'), 'id_dispositivo,contador_mensajes,fecha_hora:' || CAST(COUNT(*) AS VARCHAR) FROM medicion GROUP BY id_dispositivo, contador_mensajes, fecha_hora HAVING COUNT(*) > 1
UNION ALL
SELECT 'unique', 'dispositivo', upper(trim(dev_eui)), 'dev_eui:' || CAST(COUNT(*) AS VARCHAR) FROM dispositivo WHERE dev_eui IS NOT NULL GROUP BY upper(trim(dev_eui)) HAVING COUNT(*) > 1
UNION ALL
SELECT 'unique', 'usuario', lower(trim(email)), 'email:' || CAST(COUNT(*) AS VARCHAR) FROM usuario WHERE email IS NOT NULL GROUP BY lower(trim(email)) HAVING COUNT(*) > 1
