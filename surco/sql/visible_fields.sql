WITH u AS (SELECT * FROM usuario WHERE id_usuario = (SELECT MIN(id_usuario) FROM usuario WHERE perfil = 'Operador'))
SELECT DISTINCT g.id_campo FROM (SELECT unnest(campos) AS id_campo FROM u) g JOIN campo c ON c.id_campo = g.id_campo
