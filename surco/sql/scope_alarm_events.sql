WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_dispositivo, contador_mensajes, fecha_hora ORDER BY id_medicion) AS rn_ FROM medicion) WHERE rn_ = 1),
rules AS (SELECT * FROM regla_alarma WHERE habilitada),
bound AS (SELECT r.id_medicion, r.id_dispositivo, r.fecha_hora, r.valores_medidos, ru.*
          FROM r JOIN dispositivo d ON d.id_dispositivo = r.id_dispositivo
          JOIN rules ru ON ru.id_tipo IS NULL OR ru.id_tipo = d.id_tipo),
valued AS (SELECT *, TRY_CAST(TRIM(regexp_extract_all(valores_medidos, '"' || clave_json || '"\s*:\s*("[^"]*"|[^,}\s]+)', 1)[-1], '"') AS DECIMAL(18,6)) AS valor_detectado FROM bound),
events AS (SELECT id_medicion, id_regla, id_dispositivo, fecha_hora, valor_detectado, descripcion, clave_json,
                  umbral_inferior, umbral_superior FROM valued
           WHERE valor_detectado < umbral_inferior OR valor_detectado > umbral_superior), u AS (SELECT * FROM usuario WHERE id_usuario = (SELECT MIN(id_usuario) FROM usuario WHERE perfil = 'Operador')),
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
        OR id_dispositivo NOT IN (SELECT id_dispositivo FROM instalacion_dispositivo WHERE fecha_fin IS NULL AND id_dispositivo IS NOT NULL)),
bound_rules AS (SELECT DISTINCT r.id_regla FROM regla_alarma r JOIN dispositivo d ON r.id_tipo IS NULL OR r.id_tipo = d.id_tipo
          WHERE d.id_dispositivo IN (SELECT id_dispositivo FROM vis))
SELECT id_medicion, id_regla FROM events WHERE id_regla IN (SELECT id_regla FROM bound_rules)
