-- Uses: staged_registry
SELECT *, row_number() OVER ranking::INT AS posicion,
       100 * defunciones / (SELECT count(*) FROM staged_registry) AS gain_pct,
       100 * sum(defunciones) OVER ranking / (SELECT count(*) FROM staged_registry) AS cumulative_gain_pct,
       prefix LIKE 'R%' AS ill_defined
FROM (SELECT cie10_code[:3] AS prefix, count(*) AS defunciones
      FROM staged_registry WHERE cie10_code IS NOT NULL AND gbd_nombre IS NULL GROUP BY 1)
WINDOW ranking AS (ORDER BY defunciones DESC, prefix)
