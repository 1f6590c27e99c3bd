SELECT 'rule_thresholds' AS regla, 'regla_alarma' AS tabla, CAST(id_regla AS VARCHAR) AS clave,
       CASE WHEN umbral_inferior IS NULL AND umbral_superior IS NULL THEN 'no_bounds' ELSE 'inverted' END AS detalle
FROM regla_alarma
WHERE (umbral_inferior IS NULL AND umbral_superior IS NULL) OR umbral_inferior > umbral_superior
