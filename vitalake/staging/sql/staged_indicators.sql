-- The staged death indicators without their id.
-- Uses: harmonized_exports
WITH candidates AS (
    SELECT country_code, upper(indicator_code) AS indicator_code, data_year, sex, age_group_code, age_group,
           if(deaths BETWEEN 0 AND 1e9, deaths, NULL) AS deaths,
           if(pct_of_deaths BETWEEN 0 AND 100, pct_of_deaths, NULL) AS pct_of_deaths,
           if(std_rate >= 0 AND isfinite(std_rate), std_rate, NULL) AS std_rate,
           if(crude_rate >= 0 AND isfinite(crude_rate), crude_rate, NULL) AS crude_rate,
           source_file, indicator_name,
           nullif(lower(trim(regexp_replace(indicator_name, '[^A-Za-z0-9]+', '_', 'g'), '_')), '') AS icd10_group,
           es_masculino, es_femenino, es_total, es_desconocido, id_etario, categoria_etaria,
           coalesce(deaths >= 0 AND deaths < 5, false) AS sensitive_cell_flag,
           country_name, region_code, region_name, source_location, source_export_date_raw,
           source_export_ts, privacy_class,
           sha256(concat(country_code, '||', upper(indicator_code), '||', data_year, '||', sex, '||',
                         age_group_code, '||', age_group)) AS record_hash,
           ingestion_ts
    FROM harmonized_exports
    WHERE source_table = 'indicator_deaths'
)
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY country_code, indicator_code, data_year, sex, age_group_code, age_group
    ORDER BY candidates) = 1
