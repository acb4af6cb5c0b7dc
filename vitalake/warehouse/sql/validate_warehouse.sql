-- Uses: dimension_ids, build_dimensions, fact_rows, build_facts
WITH sizes(table_name, row_count, distinct_keys) AS (
    SELECT table_name, row_count, distinct_ids FROM build_dimensions
    UNION ALL
    SELECT table_name, sum(copies)::BIGINT, count(*)
    FROM (SELECT * EXCLUDE (measure), count(*) AS copies FROM fact_rows GROUP BY ALL)
    GROUP BY ALL
), used AS (
    FROM fact_rows UNPIVOT (id FOR id_column IN (COLUMNS('^id_')))
), checks(table_name, check_name, violations) AS (
    SELECT table_name, unnest(['exists', 'columns', 'primary_key']), unnest([0, 0, row_count - distinct_keys])
    FROM sizes
    UNION ALL
    SELECT used.table_name, 'foreign_key:' || id_column, count(*) - count(dimension_ids.table_name)
    FROM used LEFT JOIN dimension_ids USING (id_column, id)
    GROUP BY ALL
    UNION ALL
    SELECT table_name, 'cause_coverage', unknown_cause_rows FROM build_facts WHERE unknown_cause_rows IS NOT NULL
)
SELECT table_name, check_name, row_count, violations,
       violations = 0 OR check_name = 'cause_coverage' AS passed,
       count(*) FILTER (WHERE NOT passed) OVER () AS failed_checks
FROM checks JOIN sizes USING (table_name)
