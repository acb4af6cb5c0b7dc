-- Uses: staged_registry, period_change
WITH settings AS (
    SELECT anio_ocurrencia, unnest(['sitio', 'asistencia']) AS aspecto, unnest([tipo_ocurrencia, asistencia_medica]) AS stated
    FROM staged_registry WHERE anio_ocurrencia BETWEEN 2015 AND 2024
), counts AS (
    SELECT aspecto, coalesce(stated, 'Desconocido') AS valor,
           count(*) FILTER (WHERE anio_ocurrencia <= 2019) AS defunciones_pre,
           count(*) FILTER (WHERE anio_ocurrencia >= 2020) AS defunciones_post
    FROM settings GROUP BY 1, 2
)
SELECT counts.*, 100 * counts.defunciones_pre / nullif(overall.defunciones_pre, 0) AS share_pre_pct,
       100 * counts.defunciones_post / nullif(overall.defunciones_post, 0) AS share_post_pct,
       share_post_pct - share_pre_pct AS shift_points
FROM counts, period_change AS overall
