WITH h AS (SELECT upper(trim(dev_eui)) AS dev, contador_mensajes AS n, fecha_hora AS f, gateway_eui AS g, max(rssi) AS rssi FROM uplink
           WHERE fecha_hora IS NOT NULL AND contador_mensajes IS NOT NULL AND upper(trim(dev_eui)) IN (SELECT upper(trim(dev_eui)) FROM dispositivo)
           GROUP BY ALL)
SELECT g AS gateway_eui, count(*) AS mensajes,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM h o WHERE o.dev = h.dev AND o.n = h.n AND o.f = h.f AND o.g <> h.g)) AS exclusivos,
       count(DISTINCT dev) AS dispositivos,
       count(DISTINCT dev) FILTER (WHERE NOT EXISTS (SELECT 1 FROM h o WHERE o.dev = h.dev AND o.g <> h.g)) AS dispositivos_exclusivos,
       avg(rssi) AS rssi_promedio
FROM h GROUP BY g
