WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_dispositivo, contador_mensajes, fecha_hora ORDER BY id_medicion) AS rn_ FROM medicion) WHERE rn_ = 1),
rules AS (SELECT * FROM regla_alarma WHERE habilitada),
bound AS (SELECT r.id_medicion, r.id_dispositivo, r.fecha_hora, r.valores_medidos, ru.*
          FROM r JOIN dispositivo d ON d.id_dispositivo = r.id_dispositivo
          JOIN rules ru ON ru.id_tipo IS NULL OR ru.id_tipo = d.id_tipo),
valued AS (SELECT *, TRY_CAST(TRIM(regexp_extract_all(valores_medidos, '"' || clave_json || '"\s*:\s*("[^"]*"|[^,}\s]+)', 1)[-1], '"') AS DECIMAL(18,6)) AS valor_detectado FROM bound),
events AS (SELECT id_medicion, id_regla, id_dispositivo, fecha_hora, valor_detectado, descripcion, clave_json,
                  umbral_inferior, umbral_superior FROM valued
           WHERE valor_detectado < umbral_inferior OR valor_detectado > umbral_superior)
SELECT id_regla, descripcion, CAST(COUNT(*) AS BIGINT) AS total_eventos
FROM events WHERE fecha_hora >= TIMESTAMPTZ '2025-11-30 00:00:00+00' - INTERVAL 30 DAY
GROUP BY id_regla, descripcion ORDER BY total_eventos DESC, id_regla
