SELECT id_medicion, id_dispositivo, id_gateway, fecha_hora, valores_medidos, rssi, snr, contador_mensajes,
       CAST(timezone('UTC', fecha_hora) AS DATE) AS fecha FROM medicion
