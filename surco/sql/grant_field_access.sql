SELECT DISTINCT g.id_usuario, g.id_campo FROM (SELECT id_usuario, unnest(campos) AS id_campo FROM usuario) g
JOIN campo c ON c.id_campo = g.id_campo
