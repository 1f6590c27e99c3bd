SELECT id_usuario, nombre, apellido, email, perfil FROM usuario
