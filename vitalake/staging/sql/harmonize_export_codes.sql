-- Uses: harmonized_exports
SELECT source_table, sex, age_group_code, age_group, es_masculino, es_femenino, es_total,
       es_desconocido, id_etario, categoria_etaria, count(*) AS row_count
FROM harmonized_exports
GROUP BY ALL
