SELECT 'plaintext_secret' AS regla, 'usuario' AS tabla, CAST(id_usuario AS VARCHAR) AS clave, 'contrasena' AS detalle
FROM usuario WHERE NOT COALESCE(regexp_matches(contrasena, '^\$2[aby]\$'), FALSE)
