WITH h AS (SELECT 'asignacion_pivote' AS tabla, id_asignacion AS id, id_pivote AS clave, fecha_inicio, fecha_fin FROM asignacion_pivote
           UNION ALL SELECT 'instalacion_dispositivo', id_instalacion, id_dispositivo, fecha_inicio, fecha_fin FROM instalacion_dispositivo),
n AS (SELECT *, lead(fecha_inicio) OVER (PARTITION BY tabla, clave ORDER BY fecha_inicio, id) AS siguiente FROM h)
SELECT tabla, id, fecha_inicio, least(fecha_fin, siguiente) AS fecha_fin, least(fecha_fin, siguiente) IS DISTINCT FROM fecha_fin AS corregida FROM n
