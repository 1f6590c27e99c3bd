SELECT CAST((SELECT COALESCE(MAX(id_registro), 0) + 1 FROM registro_cambios) + i AS BIGINT) AS id_registro,
       TIMESTAMPTZ '2025-11-30 00:00:00+00' AS fecha_hora, 'rol_administrador' AS usuario_bd, CAST(NULL AS BIGINT) AS usuario_app,
       CAST(NULL AS VARCHAR) AS direccion_ip, tabla, 'TRUNCATE' AS operacion, CAST(NULL AS VARCHAR) AS clave_registro,
       CAST(NULL AS VARCHAR) AS datos_anteriores, CAST(NULL AS VARCHAR) AS datos_nuevos,
       CAST(NULL AS VARCHAR[]) AS columnas_modificadas
FROM (VALUES (0, 'campo'), (1, 'lote'), (2, 'sector'), (3, 'pivote'), (4, 'asignacion_pivote'), (5, 'dispositivo'), (6, 'instalacion_dispositivo'), (7, 'medicion'), (8, 'regla_alarma'), (9, 'usuario')) AS t(i, tabla)
