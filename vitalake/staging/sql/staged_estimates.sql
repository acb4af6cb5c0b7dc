-- The staged estimates without their id.
WITH parsed AS (
    SELECT *,
           CASE sex WHEN 'Both' THEN 'Ambos' WHEN 'Male' THEN 'Hombre' WHEN 'Female' THEN 'Mujer' ELSE sex END AS sexo,
           CASE metric WHEN 'Number' THEN 'Número' WHEN 'Rate' THEN 'Tasa' WHEN 'Percent' THEN 'Porcentaje'
                ELSE trim(metric, ' ') END AS metric_name,
           try_cast(regexp_extract(data_year, '^ *[+-]?[0-9]+ *$') AS BIGINT) AS year_no,
           try_cast(regexp_extract(val, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE) AS valor,
           try_cast(regexp_extract(lower_bound, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE) AS low,
           try_cast(regexp_extract(upper_bound, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE) AS high
    FROM burden_estimates
)
SELECT DISTINCT
       population_group AS grupo_poblacion,
       nullif(regexp_extract(measure_name,
              '(?s)^ *(Deaths|DALYs|YLDs|YLLs|Prevalence|Incidence) *(\(.*\))? *$', 1), '') AS medida,
       if(metric_name IN ('Número', 'Tasa', 'Porcentaje'), metric_name, NULL) AS metrica,
       location_name AS pais, country_code AS pais_iso3, sexo,
       lower(trim(sexo, ' ')) IS NOT DISTINCT FROM 'hombre' AS es_masculino,
       lower(trim(sexo, ' ')) IS NOT DISTINCT FROM 'mujer' AS es_femenino,
       lower(trim(sexo, ' ')) IS NOT DISTINCT FROM 'ambos' AS es_total,
       NOT (es_masculino OR es_femenino OR es_total) AS es_desconocido,
       age AS grupo_edad, cause AS causa,
       if(age = 'All ages', 99, NULL) AS id_etario, if(age = 'All ages', 'Total', NULL) AS categoria_etaria,
       gbd_code, gbd_nombre, gbd_cause_id, year_no::INT AS anio, valor,
       if(low BETWEEN 0 AND valor, low, NULL) AS limite_inferior,
       if(high >= valor AND isfinite(high), high, NULL) AS limite_superior,
       source_file, ingestion_ts
FROM parsed
JOIN country_codes ON country_name = location_name
LEFT JOIN cause_groups ON gbd_nombre = cause AND gbd_code IS NOT NULL
WHERE year_no BETWEEN 1990 AND 2023 AND valor >= 0 AND isfinite(valor)
