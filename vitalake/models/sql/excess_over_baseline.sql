-- Uses: monthly_excess
SELECT anio, mes, anio <= 2019 AS es_pre_covid, observado, esperado, exceso, r2
FROM monthly_excess
WHERE causa_capitulo = ''
