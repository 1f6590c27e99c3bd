SELECT id_dispositivo, id_tipo, tipo, categoria, fabricante, modelo, numero_serie, dev_eui, app_eui, app_key, at_pin, ota_pin,
       intervalo_transmision, 'off' AS estado_operativo, estado_comunicacion
FROM dispositivo WHERE lower(trim(estado_operativo)) = 'on' AND lower(trim(estado_comunicacion)) = 'disconnected'
