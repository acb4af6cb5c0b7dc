-- Uses: crosstab_cells, age_bands
SELECT source_file, codigo, sexo, id_etario, grupo_edad,
       try_cast(regexp_extract(source_file, '(19\d\d|20[012]\d|2030)_csv\.csv$', 1) AS INT) AS anio,
       try_cast(trunc(fsum(deaths)) AS BIGINT) AS defunciones,
       max(ingestion_ts) AS ingestion_ts
FROM crosstab_cells JOIN age_bands USING (grupo_edad)
GROUP BY ALL
