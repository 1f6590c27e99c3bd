SELECT tabla, CAST(COUNT(*) AS BIGINT) AS cambios,
       CAST(COUNT(*) FILTER (WHERE operacion = 'INSERT') AS BIGINT) AS altas,
       CAST(COUNT(*) FILTER (WHERE operacion = 'UPDATE') AS BIGINT) AS modificaciones,
       CAST(COUNT(*) FILTER (WHERE operacion = 'DELETE') AS BIGINT) AS bajas,
       CAST(COUNT(*) FILTER (WHERE usuario_app IS NULL) AS BIGINT) AS sin_usuario_app,
       CAST(COUNT(DISTINCT usuario_app) AS BIGINT) AS usuarios_distintos, MAX(fecha_hora) AS ultimo_cambio
FROM registro_cambios WHERE fecha_hora >= TIMESTAMPTZ '2025-11-30 00:00:00+00' - INTERVAL 30 DAY
GROUP BY tabla ORDER BY cambios DESC, tabla
