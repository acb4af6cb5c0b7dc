-- Every age cell of a row of one sex, as a number, with the label of the band that it feeds.
WITH cells AS (
    SELECT source_file, line_no, codigo, sexo, ingestion_ts, age_column,
           try_cast(regexp_extract(cell, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE) AS parsed
    FROM crosstab_deaths UNPIVOT INCLUDE NULLS (
        cell FOR age_column IN (COLUMNS('^(menores_de_1|edad_.*|no_especificada)$')))
    WHERE sexo IN ('Hombres', 'Mujeres')
)
SELECT source_file, line_no, codigo, sexo, ingestion_ts, if(isfinite(parsed), parsed, NULL) AS deaths,
       CASE WHEN age_column = 'menores_de_1' THEN 'Menores de 1'
            WHEN age_column IN ('edad_1', 'edad_2', 'edad_3', 'edad_4') THEN '1 a 4'
            WHEN age_column = 'edad_85_y_mas' THEN '85 y más'
            WHEN age_column = 'no_especificada' THEN 'No especificada'
            ELSE replace(age_column[6:], '_', ' ') END AS grupo_edad
FROM cells
