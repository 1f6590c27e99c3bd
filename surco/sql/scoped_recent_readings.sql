WITH u AS (SELECT * FROM usuario WHERE id_usuario = (SELECT MIN(id_usuario) FROM usuario WHERE perfil = 'Operador')),
g AS (SELECT DISTINCT unnest(campos) AS id_campo FROM u),
cdf AS (
  SELECT i.id_instalacion, i.id_dispositivo,
         CASE WHEN i.id_campo IS NOT NULL THEN 'campo' WHEN i.id_sector IS NOT NULL THEN 'sector'
              WHEN i.id_pivote IS NOT NULL THEN 'pivote' END AS tipo_lugar,
         COALESCE(i.id_campo, i.id_sector, i.id_pivote) AS id_lugar,
         CASE WHEN i.id_campo IS NOT NULL THEN i.id_campo WHEN i.id_sector IS NOT NULL THEN l.id_campo
              WHEN i.id_pivote IS NOT NULL THEN p.id_campo END AS id_campo
  FROM instalacion_dispositivo i
  LEFT JOIN sector s ON s.id_sector = i.id_sector LEFT JOIN lote l ON l.id_lote = s.id_lote
  LEFT JOIN pivote p ON p.id_pivote = i.id_pivote
  WHERE i.fecha_fin IS NULL),
vis AS (SELECT id_dispositivo FROM dispositivo WHERE id_dispositivo IN (SELECT id_dispositivo FROM cdf WHERE id_campo IN (SELECT id_campo FROM g))
        OR id_dispositivo NOT IN (SELECT id_dispositivo FROM instalacion_dispositivo WHERE fecha_fin IS NULL AND id_dispositivo IS NOT NULL))
SELECT id_dispositivo, CAST(COUNT(*) AS BIGINT) AS lecturas FROM medicion
WHERE fecha_hora >= TIMESTAMPTZ '2025-11-30 00:00:00+00' - INTERVAL 7 DAY AND id_dispositivo IN (SELECT id_dispositivo FROM vis)
GROUP BY id_dispositivo
