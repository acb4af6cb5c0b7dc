-- Uses: staged_registry, view_registry, feature_table, excess_summary
SELECT anio AS anio_ocurrencia, staged, warehoused, coalesce(featured, 0) AS featured, exceso
FROM (SELECT coalesce(anio_ocurrencia, -1) AS anio, count(*) AS staged FROM staged_registry GROUP BY 1)
LEFT JOIN (SELECT anio_ocurrencia AS anio, sum(defuncion)::BIGINT AS warehoused
           FROM view_registry GROUP BY 1) USING (anio)
LEFT JOIN (SELECT anio, sum(defunciones)::BIGINT AS featured FROM feature_table GROUP BY 1) USING (anio)
LEFT JOIN excess_summary USING (anio)
