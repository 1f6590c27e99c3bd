WITH last AS (SELECT id_dispositivo, MAX(fecha_hora) AS u FROM medicion WHERE fecha_hora <= TIMESTAMPTZ '2025-11-30 00:00:00+00' GROUP BY id_dispositivo)
SELECT d.id_dispositivo, l.u AS ultima_lectura, CAST(epoch_us(TIMESTAMPTZ '2025-11-30 00:00:00+00') - epoch_us(l.u) AS BIGINT) AS silencio
FROM dispositivo d LEFT JOIN last l ON l.id_dispositivo = d.id_dispositivo
WHERE l.u IS NULL OR l.u < TIMESTAMPTZ '2025-11-30 00:00:00+00' - INTERVAL 2 HOUR
