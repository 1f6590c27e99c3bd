WITH u AS (SELECT * FROM usuario WHERE id_usuario = (SELECT MIN(id_usuario) FROM usuario WHERE perfil = 'Operador'))
SELECT id_lote, id_campo FROM lote WHERE id_campo IN (SELECT unnest(campos) FROM u)
