SELECT 'exactly_one' AS regla, 'instalacion_dispositivo' AS tabla, CAST(id_instalacion AS VARCHAR) AS clave,
       CAST((id_campo IS NOT NULL)::INT + (id_sector IS NOT NULL)::INT + (id_pivote IS NOT NULL)::INT AS VARCHAR) AS detalle
FROM instalacion_dispositivo
WHERE (id_campo IS NOT NULL)::INT + (id_sector IS NOT NULL)::INT + (id_pivote IS NOT NULL)::INT <> 1
