SELECT * FROM medicion WHERE fecha_hora >= TIMESTAMPTZ '2025-10-31 00:00:00+00'
