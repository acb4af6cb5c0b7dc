-- Every raw death with its labels, dates and age.
-- Uses: numbered_deaths, coded_cells, fill_block_dictionary, months, age_bands
WITH labelled_cells AS (
    SELECT death_no, staged_name,
           if(coalesce(etiqueta, codigo) IN ('Ignorado', 'Desconocido', 'No Especificado'),
              NULL, coalesce(etiqueta, codigo)) AS meaning
    FROM coded_cells LEFT JOIN fill_block_dictionary USING (variable, codigo)
), labels AS (
    FROM labelled_cells PIVOT (max(meaning) FOR staged_name IN (
        'dep_registro', 'mun_registro', 'mes_registro', 'dep_ocurrencia', 'mun_ocurrencia', 'sexo',
        'mes_ocurrencia', 'periodo_edad', 'estado_civil', 'escolaridad', 'ocupacion', 'nacionalidad',
        'pais_residencia', 'dep_residencia', 'mun_residencia', 'asistencia_medica', 'tipo_ocurrencia'))
), numbers AS (
    SELECT death_no, edadif, caudef, source_file, ingestion_ts, anio AS file_year,
           try_cast(regexp_extract(anoreg, '^ *[+-]?[0-9]+ *$') AS BIGINT) AS registered,
           try_cast(regexp_extract(anoocu, '^ *[+-]?[0-9]+ *$') AS BIGINT) AS died,
           try_cast(regexp_extract(diaocu, '^ *[+-]?[0-9]+ *$') AS BIGINT) AS day_no,
           try_cast(regexp_extract(edadif, '^ *[+-]?[0-9]+ *$') AS BIGINT) AS stated_age
    FROM numbered_deaths
), valid AS (
    SELECT labels.* EXCLUDE (death_no), edadif, caudef, source_file, ingestion_ts,
           if(file_year BETWEEN 1900 AND 2030, file_year, NULL) AS anio,
           if(registered BETWEEN 1900 AND 2030, registered, NULL)::INT AS anio_registro,
           if(died BETWEEN 1900 AND 2030, died, NULL)::INT AS anio_ocurrencia,
           month_no AS mes_ocurrencia_num,
           if(day_no BETWEEN 1 AND 31, day_no, NULL)::INT AS dia_ocurrencia,
           try(make_date(anio_ocurrencia, month_no, dia_ocurrencia)) AS fecha_ocurrencia,
           contains(periodo_edad, 'mes') AS es_menor_de_1_anio,
           CASE WHEN es_menor_de_1_anio THEN 0 WHEN stated_age BETWEEN 0 AND 120 THEN stated_age END::INT AS edad,
           CASE WHEN edad IS NULL THEN 98 WHEN edad = 0 THEN 1 WHEN edad < 5 THEN 2
                WHEN edad >= 85 THEN 19 ELSE 3 + (edad - 5) // 5 END AS id_etario
    FROM numbers
    JOIN labels USING (death_no)
    LEFT JOIN (
        SELECT month_no,
               unnest(list_distinct([lower(month_name), month_no::TEXT, printf('%02d', month_no)])) AS spelling
        FROM months
    ) ON lower(mes_ocurrencia) = spelling
)
FROM valid JOIN age_bands USING (id_etario)
