-- The rows of all six facts with their main measure.
-- Uses: fact_registry, fact_crosstab, fact_estimates, fact_annual, fact_indicators, fact_population
SELECT table_name, measure::DOUBLE AS measure, COLUMNS('^id_')
FROM (
    SELECT 'fact_registry' AS table_name, defuncion AS measure, * FROM fact_registry
    UNION ALL BY NAME SELECT 'fact_crosstab' AS table_name, defunciones AS measure, * FROM fact_crosstab
    UNION ALL BY NAME SELECT 'fact_estimates' AS table_name, valor AS measure, * FROM fact_estimates
    UNION ALL BY NAME SELECT 'fact_annual' AS table_name, defunciones AS measure, * FROM fact_annual
    UNION ALL BY NAME SELECT 'fact_indicators' AS table_name, deaths AS measure, * FROM fact_indicators
    UNION ALL BY NAME SELECT 'fact_population' AS table_name, population AS measure, * FROM fact_population
)
