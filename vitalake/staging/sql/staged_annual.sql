-- The staged ministry series without their id.
WITH parsed AS (
    SELECT *, try_cast(regexp_extract(data_year, '^ *[+-]?[0-9]+ *$') AS BIGINT) AS year_no,
           try_cast(regexp_extract(total_deaths, '^ *[+-]?[0-9]+ *$') AS BIGINT) AS deaths,
           try_cast(regexp_extract(mortality_rate_per_1000,
                                   '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE) AS rate
    FROM ministry_series
), series(source_table, source_note, ingestion_ts, anio, defunciones, tasa_por_100k) AS (
    SELECT source_table, source_note, ingestion_ts, if(year_no BETWEEN 2000 AND 2030, year_no, NULL),
           if(deaths >= 0, deaths, NULL), NULL
    FROM parsed WHERE source_table = 'annual_counts'
    UNION
    SELECT source_table, source_note, ingestion_ts, if(year_no BETWEEN 2000 AND 2020, year_no, NULL),
           NULL, if(rate >= 0 AND isfinite(rate), 100 * rate, NULL)
    FROM parsed WHERE source_table = 'annual_rates'
)
SELECT source_table, 'GTM' AS pais_iso3, anio::INT AS anio, defunciones, tasa_por_100k, ingestion_ts
FROM series
