SELECT 'enum' AS regla, 'dispositivo' AS tabla, CAST(id_dispositivo AS VARCHAR) AS clave, 'estado_operativo=' || estado_operativo AS detalle
FROM dispositivo WHERE estado_operativo NOT IN ('on', 'off')
UNION ALL SELECT 'enum', 'dispositivo', CAST(id_dispositivo AS VARCHAR), 'estado_comunicacion=' || estado_comunicacion
FROM dispositivo WHERE estado_comunicacion NOT IN ('connected', 'disconnected')
UNION ALL SELECT 'enum', 'usuario', CAST(id_usuario AS VARCHAR), 'perfil=' || perfil
FROM usuario WHERE perfil NOT IN ('Operador', 'Configurador', 'Administrador')
UNION ALL SELECT 'enum', 'registro_cambios', CAST(id_registro AS VARCHAR), 'operacion=' || operacion
FROM registro_cambios WHERE operacion NOT IN ('INSERT', 'UPDATE', 'DELETE', 'TRUNCATE')
