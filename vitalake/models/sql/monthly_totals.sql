-- Monthly deaths of each series, and of the nation as the series with empty names.
-- Uses: feature_table
SELECT coalesce(departamento, '') AS departamento, coalesce(causa_capitulo, '') AS causa_capitulo,
       anio, mes, sum(defunciones)::BIGINT AS observado
FROM feature_table
WHERE anio >= 2015 AND mes > 0
GROUP BY anio, mes, ROLLUP ((feature_table.departamento, feature_table.causa_capitulo))
