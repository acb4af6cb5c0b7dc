-- The 21 shared age bands.
SELECT id_etario::INT AS id_etario, grupo_edad,
       CASE WHEN id_etario <= 4 THEN 'Niñez' WHEN id_etario <= 7 THEN 'Juventud'
            WHEN id_etario <= 14 THEN 'Adultez' WHEN id_etario <= 19 THEN 'Vejez'
            WHEN id_etario = 98 THEN 'No especificado' ELSE 'Total' END AS categoria_etaria
FROM (
    SELECT band, concat(5 * band - 10, ' a ', 5 * band - 6) FROM range(3, 19) AS bands(band)
    UNION ALL
    VALUES (1, 'Menores de 1'), (2, '1 a 4'), (19, '85 y más'),
           (98, 'No especificada'), (99, 'Todas las edades')
) AS labels(id_etario, grupo_edad)
