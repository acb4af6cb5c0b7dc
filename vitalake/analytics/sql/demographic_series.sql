-- Uses: staged_registry
WITH dated AS (
    SELECT make_date(anio_ocurrencia, 1, 1) AS fecha_anio, * FROM staged_registry WHERE anio_ocurrencia IS NOT NULL
)
SELECT fecha_anio, 'edad' AS breakdown, categoria_etaria AS grupo, count(*) AS defunciones
FROM dated GROUP BY ALL
UNION ALL
SELECT fecha_anio, 'sexo', if(sexo IN ('Hombre', 'Mujer'), sexo, 'Desconocido'), count(*)
FROM dated GROUP BY ALL
