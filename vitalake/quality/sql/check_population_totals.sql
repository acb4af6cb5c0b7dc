-- Uses: staged_population
SELECT country_code, data_year, sex,
       count(DISTINCT id_etario) FILTER (WHERE id_etario <= 98 AND population IS NOT NULL) AS bands,
       fsum(population) FILTER (WHERE id_etario <= 98) AS band_total,
       max(population) FILTER (WHERE id_etario = 99) AS published_total,
       band_total - published_total AS difference,
       100 * difference / nullif(published_total, 0) AS difference_pct
FROM staged_population
WHERE data_year IS NOT NULL
GROUP BY 1, 2, 3
