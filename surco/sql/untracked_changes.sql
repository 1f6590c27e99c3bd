SELECT id_registro, fecha_hora, usuario_bd, tabla, operacion FROM registro_cambios WHERE usuario_app IS NULL
ORDER BY fecha_hora DESC, id_registro DESC
