WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_dispositivo, contador_mensajes, fecha_hora ORDER BY id_medicion) AS rn_ FROM medicion) WHERE rn_ = 1),
s AS (SELECT *, contador_mensajes - lag(contador_mensajes) OVER (PARTITION BY id_dispositivo ORDER BY fecha_hora, contador_mensajes, id_medicion) AS d FROM r)
SELECT id_dispositivo, CAST(COUNT(*) AS BIGINT) AS lecturas, CAST(AVG(rssi) AS DOUBLE) AS rssi_promedio,
       CAST(AVG(snr) AS DOUBLE) AS snr_promedio,
       CAST(COALESCE(SUM(CASE WHEN d > 1 THEN d - 1 END), 0) AS BIGINT) AS perdidos,
       CAST(COUNT(*) FILTER (WHERE d < 0) AS BIGINT) AS reinicios
FROM s GROUP BY id_dispositivo
