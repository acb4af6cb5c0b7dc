-- Uses: staged_registry, staged_annual, staged_crosstab, staged_estimates
-- Uses: staged_indicators, staged_population
WITH countries(pais_iso3, pais_nombre) AS (
    SELECT 'GTM', 'Guatemala' FROM staged_annual
    UNION SELECT pais_iso3, pais FROM staged_crosstab
    UNION SELECT pais_iso3, pais FROM staged_estimates
    UNION SELECT country_code, country_name FROM staged_indicators
    UNION SELECT country_code, country_name FROM staged_population
), places(pais_iso3, pais_nombre, dep_ocurrencia, mun_ocurrencia) AS (
    SELECT *, 'No aplica', 'No aplica' FROM countries
    UNION
    SELECT 'GTM', 'Guatemala', coalesce(dep_ocurrencia, 'No aplica'), coalesce(mun_ocurrencia, 'No aplica')
    FROM staged_registry
)
SELECT row_number() OVER (ORDER BY pais_iso3, dep_ocurrencia, mun_ocurrencia)::INT AS id_geografia,
       pais_iso3, min(pais_nombre) AS pais_nombre, dep_ocurrencia, mun_ocurrencia
FROM places
GROUP BY pais_iso3, dep_ocurrencia, mun_ocurrencia
UNION ALL
SELECT -1, 'N/A', 'No aplica', 'No aplica', 'No aplica'
