-- Uses: staged_registry, build_range_crosswalk
SELECT anio_ocurrencia, count(*) AS defunciones,
       count(*) FILTER (WHERE tier = 'range') AS by_range,
       count(*) FILTER (WHERE tier = 'override') AS by_override,
       count(*) FILTER (WHERE tier = 'name_only') AS name_only,
       count(*) FILTER (WHERE tier IS NULL AND cie10_code LIKE 'R%') AS ill_defined,
       count(*) - count(cie10_code) AS no_code,
       defunciones - count(tier) - ill_defined - no_code AS unmapped,
       100 * count(deaths.gbd_code) / count(*) AS coverage_pct
FROM staged_registry AS deaths LEFT JOIN build_range_crosswalk ON prefix = cie10_code[:3]
GROUP BY 1
