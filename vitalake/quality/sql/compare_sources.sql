-- Uses: staged_registry, staged_annual, view_regional, staged_indicators, broad_causes, staged_crosstab
SELECT *, registry - ministry AS registry_gap, 100 * registry_gap / nullif(ministry, 0) AS registry_gap_pct
FROM (SELECT anio_ocurrencia AS anio, count(*) AS registry FROM staged_registry GROUP BY 1)
FULL JOIN (SELECT anio, avg(defunciones) AS ministry FROM staged_annual
           WHERE source_table = 'annual_counts' GROUP BY 1) USING (anio)
FULL JOIN (SELECT anio_ocurrencia AS anio, fsum(valor) AS estimates FROM view_regional
           WHERE pais_iso3 = 'GTM' GROUP BY 1) USING (anio)
FULL JOIN (SELECT data_year AS anio, fsum(deaths) AS portal FROM staged_indicators JOIN broad_causes USING (icd10_group)
           WHERE country_code = 'GTM' AND sex = 'all' AND id_etario = 99 GROUP BY 1) USING (anio)
FULL JOIN (SELECT anio, sum(defunciones)::BIGINT AS crosstab FROM staged_crosstab GROUP BY 1) USING (anio)
WHERE anio IS NOT NULL
