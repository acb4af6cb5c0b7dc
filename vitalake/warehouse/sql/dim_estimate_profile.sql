-- Uses: staged_estimates
SELECT row_number() OVER (ORDER BY medida, metrica)::INT AS id_ihme_perfil, metrica, medida
FROM (SELECT DISTINCT medida, metrica FROM staged_estimates WHERE medida IS NOT NULL AND metrica IS NOT NULL)
UNION ALL
SELECT -1, 'Desconocido', 'Desconocido'
