SELECT 'not_null' AS regla, 'campo' AS tabla, CAST(id_campo AS VARCHAR) AS clave, 'id_campo' AS detalle FROM campo WHERE id_campo IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'campo' AS tabla, CAST(id_campo AS VARCHAR) AS clave, 'nombre' AS detalle FROM campo WHERE nombre IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'campo' AS tabla, CAST(id_campo AS VARCHAR) AS clave, 'ubicacion' AS detalle FROM campo WHERE ubicacion IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'campo' AS tabla, CAST(id_campo AS VARCHAR) AS clave, 'superficie' AS detalle FROM campo WHERE superficie IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'lote' AS tabla, CAST(id_lote AS VARCHAR) AS clave, 'id_lote' AS detalle FROM lote WHERE id_lote IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'lote' AS tabla, CAST(id_lote AS VARCHAR) AS clave, 'id_campo' AS detalle FROM lote WHERE id_campo IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'lote' AS tabla, CAST(id_lote AS VARCHAR) AS clave, 'nombre' AS detalle FROM lote WHERE nombre IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'lote' AS tabla, CAST(id_lote AS VARCHAR) AS clave, 'superficie' AS detalle FROM lote WHERE superficie IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'sector' AS tabla, CAST(id_sector AS VARCHAR) AS clave, 'id_sector' AS detalle FROM sector WHERE id_sector IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'sector' AS tabla, CAST(id_sector AS VARCHAR) AS clave, 'id_lote' AS detalle FROM sector WHERE id_lote IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'sector' AS tabla, CAST(id_sector AS VARCHAR) AS clave, 'nombre' AS detalle FROM sector WHERE nombre IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'pivote' AS tabla, CAST(id_pivote AS VARCHAR) AS clave, 'id_pivote' AS detalle FROM pivote WHERE id_pivote IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'pivote' AS tabla, CAST(id_pivote AS VARCHAR) AS clave, 'id_campo' AS detalle FROM pivote WHERE id_campo IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'pivote' AS tabla, CAST(id_pivote AS VARCHAR) AS clave, 'nombre' AS detalle FROM pivote WHERE nombre IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'pivote' AS tabla, CAST(id_pivote AS VARCHAR) AS clave, 'fabricante' AS detalle FROM pivote WHERE fabricante IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'pivote' AS tabla, CAST(id_pivote AS VARCHAR) AS clave, 'modelo' AS detalle FROM pivote WHERE modelo IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'dispositivo' AS tabla, CAST(id_dispositivo AS VARCHAR) AS clave, 'id_dispositivo' AS detalle FROM dispositivo WHERE id_dispositivo IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'dispositivo' AS tabla, CAST(id_dispositivo AS VARCHAR) AS clave, 'id_tipo' AS detalle FROM dispositivo WHERE id_tipo IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'dispositivo' AS tabla, CAST(id_dispositivo AS VARCHAR) AS clave, 'tipo' AS detalle FROM dispositivo WHERE tipo IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'dispositivo' AS tabla, CAST(id_dispositivo AS VARCHAR) AS clave, 'categoria' AS detalle FROM dispositivo WHERE categoria IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'dispositivo' AS tabla, CAST(id_dispositivo AS VARCHAR) AS clave, 'fabricante' AS detalle FROM dispositivo WHERE fabricante IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'dispositivo' AS tabla, CAST(id_dispositivo AS VARCHAR) AS clave, 'modelo' AS detalle FROM dispositivo WHERE modelo IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'dispositivo' AS tabla, CAST(id_dispositivo AS VARCHAR) AS clave, 'numero_serie' AS detalle FROM dispositivo WHERE numero_serie IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'dispositivo' AS tabla, CAST(id_dispositivo AS VARCHAR) AS clave, 'dev_eui' AS detalle FROM dispositivo WHERE dev_eui IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'dispositivo' AS tabla, CAST(id_dispositivo AS VARCHAR) AS clave, 'app_eui' AS detalle FROM dispositivo WHERE app_eui IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'dispositivo' AS tabla, CAST(id_dispositivo AS VARCHAR) AS clave, 'app_key' AS detalle FROM dispositivo WHERE app_key IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'dispositivo' AS tabla, CAST(id_dispositivo AS VARCHAR) AS clave, 'at_pin' AS detalle FROM dispositivo WHERE at_pin IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'dispositivo' AS tabla, CAST(id_dispositivo AS VARCHAR) AS clave, 'ota_pin' AS detalle FROM dispositivo WHERE ota_pin IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'dispositivo' AS tabla, CAST(id_dispositivo AS VARCHAR) AS clave, 'intervalo_transmision' AS detalle FROM dispositivo WHERE intervalo_transmision IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'dispositivo' AS tabla, CAST(id_dispositivo AS VARCHAR) AS clave, 'estado_operativo' AS detalle FROM dispositivo WHERE estado_operativo IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'dispositivo' AS tabla, CAST(id_dispositivo AS VARCHAR) AS clave, 'estado_comunicacion' AS detalle FROM dispositivo WHERE estado_comunicacion IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'asignacion_pivote' AS tabla, CAST(id_asignacion AS VARCHAR) AS clave, 'id_asignacion' AS detalle FROM asignacion_pivote WHERE id_asignacion IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'asignacion_pivote' AS tabla, CAST(id_asignacion AS VARCHAR) AS clave, 'id_pivote' AS detalle FROM asignacion_pivote WHERE id_pivote IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'asignacion_pivote' AS tabla, CAST(id_asignacion AS VARCHAR) AS clave, 'id_lote' AS detalle FROM asignacion_pivote WHERE id_lote IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'asignacion_pivote' AS tabla, CAST(id_asignacion AS VARCHAR) AS clave, 'fecha_inicio' AS detalle FROM asignacion_pivote WHERE fecha_inicio IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'instalacion_dispositivo' AS tabla, CAST(id_instalacion AS VARCHAR) AS clave, 'id_instalacion' AS detalle FROM instalacion_dispositivo WHERE id_instalacion IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'instalacion_dispositivo' AS tabla, CAST(id_instalacion AS VARCHAR) AS clave, 'id_dispositivo' AS detalle FROM instalacion_dispositivo WHERE id_dispositivo IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'instalacion_dispositivo' AS tabla, CAST(id_instalacion AS VARCHAR) AS clave, 'fecha_inicio' AS detalle FROM instalacion_dispositivo WHERE fecha_inicio IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'medicion' AS tabla, CAST(id_medicion AS VARCHAR) AS clave, 'id_medicion' AS detalle FROM medicion WHERE id_medicion IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'medicion' AS tabla, CAST(id_medicion AS VARCHAR) AS clave, 'id_dispositivo' AS detalle FROM medicion WHERE id_dispositivo IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'medicion' AS tabla, CAST(id_medicion AS VARCHAR) AS clave, 'id_gateway' AS detalle FROM medicion WHERE id_gateway IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'medicion' AS tabla, CAST(id_medicion AS VARCHAR) AS clave, 'fecha_hora' AS detalle FROM medicion WHERE fecha_hora IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'medicion' AS tabla, CAST(id_medicion AS VARCHAR) AS clave, 'valores_medidos' AS detalle FROM medicion WHERE valores_medidos IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'medicion' AS tabla, CAST(id_medicion AS VARCHAR) AS clave, 'contador_mensajes' AS detalle FROM medicion WHERE contador_mensajes IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'medicion' AS tabla, CAST(id_medicion AS VARCHAR) AS clave, 'rssi' AS detalle FROM medicion WHERE rssi IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'medicion' AS tabla, CAST(id_medicion AS VARCHAR) AS clave, 'snr' AS detalle FROM medicion WHERE snr IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'regla_alarma' AS tabla, CAST(id_regla AS VARCHAR) AS clave, 'id_regla' AS detalle FROM regla_alarma WHERE id_regla IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'regla_alarma' AS tabla, CAST(id_regla AS VARCHAR) AS clave, 'clave_json' AS detalle FROM regla_alarma WHERE clave_json IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'regla_alarma' AS tabla, CAST(id_regla AS VARCHAR) AS clave, 'descripcion' AS detalle FROM regla_alarma WHERE descripcion IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'regla_alarma' AS tabla, CAST(id_regla AS VARCHAR) AS clave, 'habilitada' AS detalle FROM regla_alarma WHERE habilitada IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'usuario' AS tabla, CAST(id_usuario AS VARCHAR) AS clave, 'id_usuario' AS detalle FROM usuario WHERE id_usuario IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'usuario' AS tabla, CAST(id_usuario AS VARCHAR) AS clave, 'nombre' AS detalle FROM usuario WHERE nombre IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'usuario' AS tabla, CAST(id_usuario AS VARCHAR) AS clave, 'apellido' AS detalle FROM usuario WHERE apellido IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'usuario' AS tabla, CAST(id_usuario AS VARCHAR) AS clave, 'email' AS detalle FROM usuario WHERE email IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'usuario' AS tabla, CAST(id_usuario AS VARCHAR) AS clave, 'contrasena' AS detalle FROM usuario WHERE contrasena IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'usuario' AS tabla, CAST(id_usuario AS VARCHAR) AS clave, 'perfil' AS detalle FROM usuario WHERE perfil IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'registro_cambios' AS tabla, CAST(id_registro AS VARCHAR) AS clave, 'id_registro' AS detalle FROM registro_cambios WHERE id_registro IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'registro_cambios' AS tabla, CAST(id_registro AS VARCHAR) AS clave, 'fecha_hora' AS detalle FROM registro_cambios WHERE fecha_hora IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'registro_cambios' AS tabla, CAST(id_registro AS VARCHAR) AS clave, 'usuario_bd' AS detalle FROM registro_cambios WHERE usuario_bd IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'registro_cambios' AS tabla, CAST(id_registro AS VARCHAR) AS clave, 'tabla' AS detalle FROM registro_cambios WHERE tabla IS NULL
UNION ALL
SELECT 'not_null' AS regla, 'registro_cambios' AS tabla, CAST(id_registro AS VARCHAR) AS clave, 'operacion' AS detalle FROM registro_cambios WHERE operacion IS NULL
