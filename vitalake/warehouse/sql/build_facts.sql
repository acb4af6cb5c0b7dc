-- Uses: fact_rows
SELECT table_name, count(*) AS row_count, fsum(measure) AS measure_total,
       sum((id_tiempo = -1)::INT)::BIGINT AS unknown_time_rows,
       sum((id_causa = -1)::INT)::BIGINT AS unknown_cause_rows
FROM fact_rows
GROUP BY ALL
