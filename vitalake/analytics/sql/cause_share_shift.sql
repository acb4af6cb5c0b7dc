-- Uses: staged_registry
SELECT *, 100 * defunciones_pre / nullif(sum(defunciones_pre) OVER (), 0) AS share_pre_pct,
       100 * defunciones_post / nullif(sum(defunciones_post) OVER (), 0) AS share_post_pct,
       share_post_pct - share_pre_pct AS shift_points
FROM (
    SELECT coalesce(gbd_nombre, 'No aplica') AS gbd_nombre,
           count(*) FILTER (WHERE anio_ocurrencia <= 2019) AS defunciones_pre,
           count(*) FILTER (WHERE anio_ocurrencia >= 2020) AS defunciones_post
    FROM staged_registry
    WHERE anio_ocurrencia BETWEEN 2015 AND 2024
    GROUP BY 1
)
