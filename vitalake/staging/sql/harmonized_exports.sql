-- Every row of both portal exports, cleaned, harmonised and with its public lineage.
-- Uses: age_bands
WITH stacked AS (
    SELECT 'indicator_deaths' AS source_table, * FROM indicator_deaths
    UNION ALL BY NAME
    SELECT 'population_counts' AS source_table, * FROM population_counts
), cleaned AS (
    SELECT data_year, deaths, pct_of_deaths, std_rate, crude_rate, population, ingestion_ts,
           nullif(trim(regexp_replace(COLUMNS('^(source|indicator|country|region|age|sex|export).*'),
                                      '[ \t-\r\xA0\x{FEFF}]+', ' ', 'g'), ' '), '') AS '\0'
    FROM stacked
), codes(spelling, code, band) AS (
    SELECT printf('age%02d_%02d', age, age + 4), concat(age, '-', age + 4), age // 5 + 2
    FROM range(5, 85, 5) AS ages(age)
    UNION ALL
    VALUES ('age_all', 'all', 99), ('age00', '0', 1), ('age01_04', '1-4', 2), ('age85_over', '85+', 19),
           ('age55_74', '55-74', NULL), ('age75_over', '75+', NULL)
), recoded AS (
    SELECT cleaned.* REPLACE (
               CASE coalesce(lower(sex), 'unknown') WHEN 'both' THEN 'all' WHEN 'bothsexes' THEN 'all'
                    WHEN 'males' THEN 'male' WHEN 'females' THEN 'female'
                    ELSE coalesce(lower(sex), 'unknown') END AS sex,
               coalesce(by_code.code, lower(age_group_code), 'unknown') AS age_group_code,
               coalesce(by_label.code, lower(age_group), by_code.code, lower(age_group_code), 'unknown') AS age_group,
               if(data_year BETWEEN 1900 AND year(current_date) + 1, data_year, NULL) AS data_year,
               coalesce(country_code, 'GTM') AS country_code,
               coalesce(country_name, 'Guatemala') AS country_name,
               coalesce(region_code, 'CSA') AS region_code,
               coalesce(region_name, 'Central and South America') AS region_name)
    FROM cleaned
    LEFT JOIN codes AS by_code ON by_code.spelling = lower(age_group_code)
    LEFT JOIN codes AS by_label ON '[' || by_label.code || ']' = lower(age_group)
)
SELECT recoded.*, sex = 'male' AS es_masculino, sex = 'female' AS es_femenino, sex = 'all' AS es_total,
       sex NOT IN ('male', 'female', 'all') AS es_desconocido, id_etario, categoria_etaria,
       export_date AS source_export_date_raw,
       try_strptime(regexp_extract(upper(export_date), '^\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d [AP]M$'),
                    '%m/%d/%Y %I:%M:%S %p') AS source_export_ts,
       'aggregated_public' AS privacy_class
FROM recoded
LEFT JOIN codes ON code = age_group_code
LEFT JOIN age_bands ON id_etario = if(age_group_code IN ('unknown', 'age_unknown'), 98, band)
