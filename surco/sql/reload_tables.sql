SELECT 'campo' AS tabla, CAST(COUNT(*) AS BIGINT) AS filas FROM campo
UNION ALL
SELECT 'lote' AS tabla, CAST(COUNT(*) AS BIGINT) AS filas FROM lote
UNION ALL
SELECT 'sector' AS tabla, CAST(COUNT(*) AS BIGINT) AS filas FROM sector
UNION ALL
SELECT 'pivote' AS tabla, CAST(COUNT(*) AS BIGINT) AS filas FROM pivote
UNION ALL
SELECT 'asignacion_pivote' AS tabla, CAST(COUNT(*) AS BIGINT) AS filas FROM asignacion_pivote
UNION ALL
SELECT 'dispositivo' AS tabla, CAST(COUNT(*) AS BIGINT) AS filas FROM dispositivo
UNION ALL
SELECT 'instalacion_dispositivo' AS tabla, CAST(COUNT(*) AS BIGINT) AS filas FROM instalacion_dispositivo
UNION ALL
SELECT 'medicion' AS tabla, CAST(COUNT(*) AS BIGINT) AS filas FROM medicion
UNION ALL
SELECT 'regla_alarma' AS tabla, CAST(COUNT(*) AS BIGINT) AS filas FROM regla_alarma
UNION ALL
SELECT 'usuario' AS tabla, CAST(COUNT(*) AS BIGINT) AS filas FROM usuario
