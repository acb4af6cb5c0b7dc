-- Uses: staged_registry, staged_crosstab
SELECT *, row_number() OVER (PARTITION BY pais_iso3 ORDER BY defunciones DESC, gbd_nombre)::INT AS posicion
FROM (
    SELECT pais_iso3, gbd_nombre, count(*) AS defunciones FROM staged_registry GROUP BY ALL
    UNION ALL
    SELECT pais_iso3, gbd_nombre, sum(defunciones)::BIGINT FROM staged_crosstab GROUP BY ALL
)
WHERE gbd_nombre IS NOT NULL AND defunciones IS NOT NULL
QUALIFY posicion <= 10
