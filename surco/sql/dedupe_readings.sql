SELECT id_medicion, id_dispositivo, id_gateway, fecha_hora, valores_medidos, rssi, snr, contador_mensajes, CAST(copies AS BIGINT) AS copies
FROM (SELECT *, row_number() OVER w AS rn_, COUNT(*) OVER w AS copies FROM medicion
      WINDOW w AS (PARTITION BY id_dispositivo, contador_mensajes, fecha_hora ORDER BY id_medicion
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) WHERE rn_ = 1
