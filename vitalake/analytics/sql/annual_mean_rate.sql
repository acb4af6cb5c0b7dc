-- Uses: view_national
SELECT fecha_anio, avg(tasa_por_100k) AS tasa_por_100k
FROM view_national
WHERE fecha_anio IS NOT NULL
GROUP BY 1
