WITH inst AS (
  SELECT DISTINCT * FROM instalacion_dispositivo
  WHERE id_dispositivo IS NOT NULL AND id_instalacion IS NOT NULL AND fecha_inicio IS NOT NULL),
placed AS (
  SELECT i.id_instalacion, i.id_dispositivo, i.fecha_inicio, i.fecha_fin,
         CASE WHEN i.id_campo IS NOT NULL THEN 'campo' WHEN i.id_sector IS NOT NULL THEN 'sector'
              WHEN i.id_pivote IS NOT NULL THEN 'pivote' END AS tipo_lugar,
         COALESCE(i.id_campo, i.id_sector, i.id_pivote) AS id_lugar,
         CASE WHEN i.id_campo IS NOT NULL THEN i.id_campo WHEN i.id_sector IS NOT NULL THEN l.id_campo
              WHEN i.id_pivote IS NOT NULL THEN p.id_campo END AS id_campo
  FROM inst i
  LEFT JOIN sector s ON s.id_sector = i.id_sector LEFT JOIN lote l ON l.id_lote = s.id_lote
  LEFT JOIN pivote p ON p.id_pivote = i.id_pivote),
periods AS (
  SELECT id_instalacion, id_dispositivo, fecha_inicio, fecha_fin, tipo_lugar, id_lugar, MIN(id_campo) AS id_campo
  FROM placed GROUP BY id_instalacion, id_dispositivo, fecha_inicio, fecha_fin, tipo_lugar, id_lugar),
paired AS (
  SELECT *,
         LAG(id_instalacion) OVER w AS p_inst, LAG(tipo_lugar) OVER w AS p_tipo, LAG(id_lugar) OVER w AS p_lugar,
         LAG(id_campo) OVER w AS p_campo, LAG(fecha_fin) OVER w AS p_fin, ROW_NUMBER() OVER w AS rn
  FROM periods
  WINDOW w AS (PARTITION BY id_dispositivo
               ORDER BY fecha_inicio NULLS FIRST, id_instalacion NULLS FIRST, fecha_fin NULLS FIRST,
                        tipo_lugar NULLS FIRST, id_lugar NULLS FIRST, id_campo NULLS FIRST))
SELECT id_dispositivo, fecha_inicio AS fecha_movimiento, p_inst AS id_instalacion_anterior, id_instalacion,
       p_tipo AS tipo_lugar_anterior, p_lugar AS id_lugar_anterior, tipo_lugar, id_lugar,
       p_campo AS id_campo_anterior, id_campo,
       p_campo IS DISTINCT FROM id_campo AS cambia_de_campo, p_fin IS NULL AS anterior_abierto
FROM paired WHERE rn > 1
