WITH k AS (SELECT * FROM registro_cambios WHERE fecha_hora >= TIMESTAMPTZ '2025-11-30 00:00:00+00' - INTERVAL 30 DAY
           AND tabla IN ('dispositivo', 'instalacion_dispositivo', 'asignacion_pivote', 'regla_alarma', 'alarma_dispositivo'))
SELECT k.fecha_hora, k.usuario_bd AS rol_de_base, COALESCE(u.email, '(fuera de la aplicación)') AS usuario, k.tabla, k.operacion,
       CAST(k.clave_registro AS VARCHAR) AS clave_registro, array_to_string(k.columnas_modificadas, ', ') AS columnas,
       CAST(epoch_us(k.fecha_hora) - epoch_us(lag(k.fecha_hora) OVER (PARTITION BY k.tabla, CAST(k.clave_registro AS VARCHAR) ORDER BY k.fecha_hora, k.id_registro)) AS BIGINT) AS desde_el_cambio_anterior
FROM k LEFT JOIN usuario u ON u.id_usuario = k.usuario_app
ORDER BY k.fecha_hora DESC, k.id_registro DESC
