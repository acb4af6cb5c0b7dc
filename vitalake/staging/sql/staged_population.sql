-- The staged population without its id.
-- Uses: harmonized_exports
WITH candidates AS (
    SELECT country_code, data_year, sex, age_group_code, age_group,
           if(population BETWEEN 0 AND 1e9, population, NULL) AS population, source_file,
           es_masculino, es_femenino, es_total, es_desconocido, id_etario, categoria_etaria,
           false AS sensitive_cell_flag, country_name, region_code, region_name, source_location,
           source_export_date_raw, source_export_ts, privacy_class,
           sha256(concat(country_code, '||', data_year, '||', sex, '||',
                         age_group_code, '||', age_group)) AS record_hash,
           ingestion_ts
    FROM harmonized_exports
    WHERE source_table = 'population_counts'
      AND age_group_code NOT IN ('55-74', '75+', 'age00_04', 'age05_14', 'age15_24', 'age25_34', 'age35_54')
)
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY country_code, data_year, sex, age_group_code, age_group ORDER BY candidates) = 1
