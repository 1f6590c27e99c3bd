SELECT k.id_registro, k.fecha_hora, k.usuario_bd, u.email, k.operacion, k.clave_registro, k.columnas_modificadas
FROM registro_cambios k LEFT JOIN usuario u ON u.id_usuario = k.usuario_app
WHERE k.tabla = 'dispositivo' AND k.fecha_hora >= TIMESTAMPTZ '2025-10-01 00:00:00+00'
ORDER BY k.fecha_hora DESC, k.id_registro DESC
