-- Uses: staged_registry
SELECT *, row_number() OVER (ORDER BY defunciones DESC, dep_ocurrencia)::INT AS posicion
FROM (SELECT coalesce(dep_ocurrencia, 'No aplica') AS dep_ocurrencia, count(*) AS defunciones
      FROM staged_registry GROUP BY 1)
QUALIFY posicion <= 22
