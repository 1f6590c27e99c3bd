WITH u AS (SELECT * FROM usuario WHERE id_usuario = (SELECT MIN(id_usuario) FROM usuario WHERE perfil = 'Operador')),
g AS (SELECT DISTINCT unnest(campos) AS id_campo FROM u),
adm AS (SELECT COALESCE(bool_or(perfil = 'Administrador'), FALSE) AS a FROM u)
SELECT 'campo' AS tabla, id_campo AS id FROM campo WHERE (SELECT a FROM adm) OR id_campo IN (SELECT id_campo FROM g)
UNION ALL SELECT 'lote', id_lote FROM lote WHERE (SELECT a FROM adm) OR id_campo IN (SELECT id_campo FROM g)
UNION ALL SELECT 'pivote', id_pivote FROM pivote WHERE (SELECT a FROM adm) OR id_campo IN (SELECT id_campo FROM g)
UNION ALL SELECT 'sector', id_sector FROM sector WHERE (SELECT a FROM adm)
   OR id_lote IN (SELECT id_lote FROM lote WHERE id_campo IN (SELECT id_campo FROM g))
