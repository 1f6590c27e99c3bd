WITH cdf AS (
  SELECT i.id_instalacion, i.id_dispositivo,
         CASE WHEN i.id_campo IS NOT NULL THEN 'campo' WHEN i.id_sector IS NOT NULL THEN 'sector'
              WHEN i.id_pivote IS NOT NULL THEN 'pivote' END AS tipo_lugar,
         COALESCE(i.id_campo, i.id_sector, i.id_pivote) AS id_lugar,
         CASE WHEN i.id_campo IS NOT NULL THEN i.id_campo WHEN i.id_sector IS NOT NULL THEN l.id_campo
              WHEN i.id_pivote IS NOT NULL THEN p.id_campo END AS id_campo
  FROM instalacion_dispositivo i
  LEFT JOIN sector s ON s.id_sector = i.id_sector LEFT JOIN lote l ON l.id_lote = s.id_lote
  LEFT JOIN pivote p ON p.id_pivote = i.id_pivote
  WHERE i.fecha_fin IS NULL) SELECT * FROM cdf
