SELECT k.fecha_hora, COALESCE(u.email, k.usuario_bd) AS quien,
       json_extract_string(k.clave_registro, '$.id_regla') AS id_regla,
       json_extract_string(k.datos_nuevos, '$.descripcion') AS regla,
       json_extract_string(k.datos_anteriores, '$.habilitada') AS estaba,
       json_extract_string(k.datos_nuevos, '$.habilitada') AS quedo
FROM registro_cambios k LEFT JOIN usuario u ON u.id_usuario = k.usuario_app
WHERE k.tabla = 'regla_alarma' AND k.operacion = 'UPDATE' AND list_contains(k.columnas_modificadas, 'habilitada')
  AND json_extract_string(k.datos_nuevos, '$.habilitada') = 'false'
ORDER BY k.fecha_hora DESC, k.id_registro DESC
