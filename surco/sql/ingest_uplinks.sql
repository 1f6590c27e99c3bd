WITH e AS (SELECT upper(trim(dev_eui)) AS eui, COUNT(*) AS n, MIN(id_dispositivo) AS id_dispositivo FROM dispositivo
           WHERE dev_eui IS NOT NULL GROUP BY 1),
a AS (SELECT e.id_dispositivo, u.* FROM uplink u JOIN e ON e.eui = upper(trim(u.dev_eui))
      WHERE e.n = 1 AND u.fecha_hora IS NOT NULL AND u.contador_mensajes IS NOT NULL
        AND (CASE WHEN json_valid(u.valores_medidos) THEN json_type(u.valores_medidos) = 'OBJECT' ELSE FALSE END)),
k AS (SELECT *, row_number() OVER (PARTITION BY id_dispositivo, contador_mensajes, fecha_hora
                                   ORDER BY rssi DESC NULLS LAST, recibido, gateway_eui, snr DESC NULLS LAST, valores_medidos) AS rn_,
             COUNT(DISTINCT gateway_eui) OVER (PARTITION BY id_dispositivo, contador_mensajes, fecha_hora) AS g FROM a)
SELECT id_dispositivo, fecha_hora, contador_mensajes, gateway_eui AS id_gateway_eui, valores_medidos,
       CAST(rssi AS DECIMAL(18,6)) AS rssi, CAST(snr AS DECIMAL(18,6)) AS snr, CAST(g AS BIGINT) AS gateways
FROM k WHERE rn_ = 1
