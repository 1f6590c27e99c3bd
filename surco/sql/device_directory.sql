SELECT id_dispositivo, id_tipo, tipo, categoria, fabricante, modelo, numero_serie, dev_eui, intervalo_transmision,
       estado_operativo, estado_comunicacion FROM dispositivo
