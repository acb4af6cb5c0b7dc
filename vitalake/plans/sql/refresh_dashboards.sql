-- Uses: view_registry, annual_mean_rate, country_trend
WITH dated AS (
    FROM view_registry WHERE anio_ocurrencia <> -1
), studied AS (
    FROM dated WHERE anio_ocurrencia BETWEEN 2015 AND 2024
), periods AS (
    SELECT coalesce(sum(defuncion) FILTER (WHERE es_pre_covid), 0) AS pre,
           coalesce(sum(defuncion) FILTER (WHERE NOT es_pre_covid), 0) AS post
    FROM studied
), causes AS (
    SELECT gbd_nombre, sum(defuncion) AS deaths FROM view_registry GROUP BY 1
)
SELECT '1.1' AS chart, NULL::DATE AS fecha, NULL::TEXT AS serie, NULL::TEXT AS dep_ocurrencia, pre::DOUBLE AS valor FROM periods
UNION ALL SELECT '1.2', NULL, NULL, NULL, post FROM periods
UNION ALL SELECT '1.3', NULL, NULL, NULL, 100 * (post - pre) / nullif(pre, 0) FROM periods
UNION ALL SELECT '1.4', fecha_mes, pre_post_covid, NULL, sum(defuncion) FROM studied WHERE fecha_mes IS NOT NULL GROUP BY 2, 3
UNION ALL SELECT '1.5', fecha_anio, pre_post_covid, NULL, sum(defuncion) FROM studied GROUP BY 2, 3
UNION ALL SELECT '1.6', fecha_anio, NULL, NULL, tasa_por_100k FROM annual_mean_rate
UNION ALL (SELECT '2.1', NULL, gbd_nombre, NULL, deaths FROM causes ORDER BY 5 DESC, 3 LIMIT 20)
UNION ALL (SELECT '2.2', NULL, gbd_nombre, NULL, deaths FROM causes ORDER BY 5 DESC, 3 LIMIT 10)
UNION ALL SELECT '2.3', fecha_anio, pre_post_covid, NULL, sum(defuncion) FROM dated GROUP BY 2, 3
UNION ALL SELECT '2.4', fecha_anio, pais_nombre, NULL, muertes FROM country_trend WHERE gbd_nombre IS NULL
UNION ALL (SELECT '3.1', NULL, NULL, dep_ocurrencia, sum(defuncion) FROM view_registry GROUP BY 4 ORDER BY 5 DESC, 4 LIMIT 22)
UNION ALL SELECT '3.2', fecha_anio, categoria_etaria, NULL, sum(defuncion) FROM dated GROUP BY 2, 3
UNION ALL SELECT '3.3', fecha_anio, sexo_nombre, NULL, sum(defuncion) FROM dated GROUP BY 2, 3
UNION ALL SELECT '3.4', NULL, gbd_nombre, dep_ocurrencia, sum(defuncion) FROM view_registry GROUP BY 3, 4
