-- Uses: crosstab_cells
WITH lines AS (
    SELECT source_file, coalesce(fsum(deaths), 0) AS line_deaths,
           line_no = min(line_no) OVER (PARTITION BY source_file, codigo, sexo) AS is_first
    FROM crosstab_cells
    GROUP BY source_file, line_no, codigo, sexo
)
SELECT source_file, count(*) AS row_count, count(*) FILTER (WHERE is_first) AS distinct_keys,
       row_count - distinct_keys AS collisions,
       try_cast(trunc(fsum(line_deaths)) AS BIGINT) AS deaths_all,
       try_cast(trunc(fsum(line_deaths) FILTER (WHERE is_first)) AS BIGINT) AS deaths_first,
       deaths_all - deaths_first AS deaths_repeated
FROM lines
GROUP BY 1
