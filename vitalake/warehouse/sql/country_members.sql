-- The geography members that stand for a whole country.
-- Uses: dim_geography
SELECT id_geografia, pais_iso3
FROM dim_geography
WHERE id_geografia > 0 AND dep_ocurrencia = 'No aplica' AND mun_ocurrencia = 'No aplica'
