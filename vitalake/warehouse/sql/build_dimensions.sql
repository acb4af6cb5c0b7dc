-- Uses: dimension_ids
SELECT table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       min(id) AS min_id, max(id) AS max_id
FROM dimension_ids
GROUP BY ALL
