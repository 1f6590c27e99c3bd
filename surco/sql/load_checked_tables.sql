WITH d AS (SELECT *, CASE WHEN estado_operativo NOT IN ('on', 'off') OR estado_comunicacion NOT IN ('connected', 'disconnected') THEN 'check' END AS m FROM dispositivo),
l AS (SELECT *, CASE WHEN id_campo NOT IN (SELECT id_campo FROM campo) THEN 'foreign_key' END AS m FROM lote),
s AS (SELECT *, CASE WHEN id_lote NOT IN (SELECT id_lote FROM l WHERE m IS NULL) THEN 'foreign_key' END AS m FROM sector),
p AS (SELECT *, CASE WHEN id_campo NOT IN (SELECT id_campo FROM campo) THEN 'foreign_key' END AS m FROM pivote),
a AS (SELECT *, CASE WHEN id_pivote NOT IN (SELECT id_pivote FROM p WHERE m IS NULL) OR id_lote NOT IN (SELECT id_lote FROM l WHERE m IS NULL) THEN 'foreign_key' END AS m FROM asignacion_pivote),
i AS (SELECT *, CASE WHEN (id_campo IS NOT NULL)::INT + (id_sector IS NOT NULL)::INT + (id_pivote IS NOT NULL)::INT <> 1 THEN 'check'
      WHEN id_dispositivo NOT IN (SELECT id_dispositivo FROM d WHERE m IS NULL) OR id_campo NOT IN (SELECT id_campo FROM campo)
        OR id_sector NOT IN (SELECT id_sector FROM s WHERE m IS NULL) OR id_pivote NOT IN (SELECT id_pivote FROM p WHERE m IS NULL) THEN 'foreign_key' END AS m FROM instalacion_dispositivo),
r AS (SELECT id_medicion, CASE WHEN id_dispositivo NOT IN (SELECT id_dispositivo FROM d WHERE m IS NULL) THEN 'foreign_key' END AS m FROM medicion),
u AS (SELECT *, CASE WHEN perfil NOT IN ('Operador', 'Configurador', 'Administrador') THEN 'check' END AS m FROM usuario),
found AS (
SELECT 'dispositivo' AS tabla, id_dispositivo AS id, m AS motivo FROM d
UNION ALL SELECT 'lote', id_lote, m FROM l UNION ALL SELECT 'sector', id_sector, m FROM s UNION ALL SELECT 'pivote', id_pivote, m FROM p
UNION ALL SELECT 'regla_alarma', id_regla, CASE WHEN umbral_inferior IS NULL AND umbral_superior IS NULL THEN 'check' END FROM regla_alarma
UNION ALL SELECT 'asignacion_pivote', id_asignacion, coalesce(m, CASE WHEN fecha_fin IS NULL AND row_number() OVER (PARTITION BY id_pivote, m, fecha_fin IS NULL ORDER BY id_asignacion) > 1 THEN 'unique' END) FROM a
UNION ALL SELECT 'instalacion_dispositivo', id_instalacion, coalesce(m, CASE WHEN fecha_fin IS NULL AND row_number() OVER (PARTITION BY id_dispositivo, m, fecha_fin IS NULL ORDER BY id_instalacion) > 1 THEN 'unique' END) FROM i
UNION ALL SELECT 'medicion', id_medicion, coalesce(m, CASE WHEN row_number() OVER (PARTITION BY id_medicion, m) > 1 THEN 'unique' END) FROM r
UNION ALL SELECT 'usuario', id_usuario, coalesce(m, CASE WHEN row_number() OVER (PARTITION BY email, m ORDER BY id_usuario) > 1 THEN 'unique' END) FROM u)
SELECT tabla, id, motivo FROM found WHERE motivo IS NOT NULL
