-- Uses: staged_registry
SELECT *, row_number() OVER (ORDER BY defunciones DESC, gbd_nombre)::INT AS posicion, posicion <= 10 AS top_10
FROM (SELECT coalesce(gbd_nombre, 'No aplica') AS gbd_nombre, count(*) AS defunciones
      FROM staged_registry GROUP BY 1)
QUALIFY posicion <= 20
