-- Uses: staged_registry, staged_annual, staged_crosstab, staged_estimates
-- Uses: staged_indicators, staged_population, months
WITH times(year_no, month_no) AS (
    SELECT anio_ocurrencia, coalesce(mes_ocurrencia_num, 0) FROM staged_registry
    UNION SELECT anio, 0 FROM staged_annual
    UNION SELECT anio, 0 FROM staged_crosstab
    UNION SELECT anio, 0 FROM staged_estimates
    UNION SELECT data_year, 0 FROM staged_indicators
    UNION SELECT data_year, 0 FROM staged_population
)
SELECT row_number() OVER (ORDER BY year_no, month_no)::INT AS id_tiempo,
       coalesce(month_name, 'No aplica') AS mes_ocurrencia, month_no AS mes_ocurrencia_num,
       year_no AS anio_ocurrencia, year_no <= 2019 AS es_pre_covid
FROM times LEFT JOIN months USING (month_no)
WHERE year_no IS NOT NULL
UNION ALL
SELECT -1, 'No aplica', 0, -1, false
