WITH k AS (SELECT DISTINCT d.id_tipo, x.clave FROM (
             SELECT id_dispositivo, unnest(json_keys(valores_medidos)) AS clave FROM medicion WHERE json_valid(valores_medidos)
               AND json_type(CASE WHEN json_valid(valores_medidos) THEN valores_medidos END) = 'OBJECT') x
           JOIN dispositivo d ON d.id_dispositivo = x.id_dispositivo
           UNION SELECT DISTINCT id_tipo, 'bateria' FROM dispositivo)
SELECT 'rule_key_not_sensed' AS regla, 'regla_alarma' AS tabla, CAST(r.id_regla AS VARCHAR) AS clave,
       'id_tipo=' || CAST(r.id_tipo AS VARCHAR) AS detalle
FROM regla_alarma r WHERE r.id_tipo IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM k WHERE k.id_tipo = r.id_tipo AND k.clave = r.clave_json)
