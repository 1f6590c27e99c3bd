WITH fields AS (SELECT DISTINCT id_campo FROM campo WHERE id_campo IS NOT NULL),
cdf AS (
  SELECT i.id_dispositivo,
         CASE WHEN i.id_campo IS NOT NULL THEN i.id_campo WHEN i.id_sector IS NOT NULL THEN l.id_campo
              WHEN i.id_pivote IS NOT NULL THEN p.id_campo END AS id_campo
  FROM instalacion_dispositivo i
  LEFT JOIN sector s ON s.id_sector = i.id_sector LEFT JOIN lote l ON l.id_lote = s.id_lote
  LEFT JOIN pivote p ON p.id_pivote = i.id_pivote
  WHERE i.fecha_fin IS NULL),
placed AS (
  SELECT DISTINCT id_dispositivo, id_campo FROM cdf
  WHERE id_campo IN (SELECT id_campo FROM fields)
    AND id_dispositivo IN (SELECT id_dispositivo FROM dispositivo)),
loose AS (
  SELECT DISTINCT id_dispositivo FROM dispositivo
  WHERE id_dispositivo NOT IN (SELECT id_dispositivo FROM instalacion_dispositivo
                               WHERE fecha_fin IS NULL AND id_dispositivo IS NOT NULL)),
plots AS (SELECT DISTINCT id_lote, id_campo FROM lote WHERE id_campo IN (SELECT id_campo FROM fields)),
own AS (
  SELECT id_campo, 'campo' AS tabla, COUNT(*) AS n FROM campo WHERE id_campo IN (SELECT id_campo FROM fields) GROUP BY 1
  UNION ALL SELECT id_campo, 'lote', COUNT(*) FROM lote WHERE id_campo IN (SELECT id_campo FROM fields) GROUP BY 1
  UNION ALL SELECT id_campo, 'pivote', COUNT(*) FROM pivote WHERE id_campo IN (SELECT id_campo FROM fields) GROUP BY 1
  UNION ALL SELECT p.id_campo, 'sector', COUNT(*) FROM sector s JOIN plots p ON p.id_lote = s.id_lote GROUP BY 1
  UNION ALL SELECT p.id_campo, 'dispositivo', COUNT(*) FROM dispositivo d JOIN placed p ON p.id_dispositivo = d.id_dispositivo GROUP BY 1
  UNION ALL SELECT p.id_campo, 'instalacion_dispositivo', COUNT(*)
            FROM instalacion_dispositivo i JOIN placed p ON p.id_dispositivo = i.id_dispositivo GROUP BY 1
  UNION ALL SELECT p.id_campo, 'medicion', COUNT(*) FROM medicion m JOIN placed p ON p.id_dispositivo = m.id_dispositivo GROUP BY 1),
shared AS (
  SELECT 'dispositivo' AS tabla, COUNT(*) AS n FROM dispositivo WHERE id_dispositivo IN (SELECT id_dispositivo FROM loose)
  UNION ALL SELECT 'instalacion_dispositivo', COUNT(*) FROM instalacion_dispositivo
            WHERE id_dispositivo IN (SELECT id_dispositivo FROM loose)
  UNION ALL SELECT 'medicion', COUNT(*) FROM medicion WHERE id_dispositivo IN (SELECT id_dispositivo FROM loose)),
every AS (
  SELECT * FROM own
  UNION ALL SELECT f.id_campo, s.tabla, s.n FROM fields f CROSS JOIN shared s)
SELECT CAST(id_campo AS BIGINT) AS id_campo, tabla, CAST(SUM(n) AS BIGINT) AS filas
FROM every GROUP BY 1, 2 HAVING SUM(n) > 0
