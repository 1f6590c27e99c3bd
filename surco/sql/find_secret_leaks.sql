WITH imgs AS (SELECT id_registro, tabla, datos_anteriores AS img FROM registro_cambios WHERE datos_anteriores IS NOT NULL
              UNION ALL SELECT id_registro, tabla, datos_nuevos FROM registro_cambios WHERE datos_nuevos IS NOT NULL),
ks AS (SELECT * FROM (VALUES ('contrasena'), ('app_key'), ('at_pin'), ('ota_pin')) AS t(k)),
unm AS (SELECT i.id_registro, i.tabla, 'unmasked:' || ks.k AS causa FROM imgs i, ks
        WHERE json_valid(i.img) AND json_extract_string(i.img, '$.' || ks.k) IS NOT NULL
          AND json_extract_string(i.img, '$.' || ks.k) <> '***'),
sec AS (SELECT DISTINCT s FROM (SELECT app_key AS s FROM dispositivo UNION ALL SELECT contrasena FROM usuario) WHERE length(s) >= 8),
con AS (SELECT i.id_registro, i.tabla, 'contains_secret' AS causa FROM imgs i JOIN sec ON contains(i.img, sec.s))
SELECT DISTINCT * FROM (SELECT * FROM unm UNION ALL SELECT * FROM con)
