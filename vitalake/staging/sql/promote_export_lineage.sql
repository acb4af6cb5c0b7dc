-- Uses: harmonized_exports
SELECT source_table, source_file, country_code, country_name, region_code, region_name,
       source_location, source_export_date_raw, source_export_ts, privacy_class, count(*) AS row_count
FROM harmonized_exports
GROUP BY ALL
