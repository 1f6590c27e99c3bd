SELECT r.id_regla, d.id_dispositivo, r.habilitada, r.clave_json
FROM regla_alarma r JOIN dispositivo d ON r.id_tipo IS NULL OR r.id_tipo = d.id_tipo
