-- Uses: staged_registry
WITH deaths AS (
    SELECT coalesce(gbd_nombre, 'No aplica') AS gbd_nombre, coalesce(dep_ocurrencia, 'No aplica') AS department
    FROM staged_registry
), causes AS (
    SELECT gbd_nombre, histogram(department) AS counts, count(*) AS total,
           (SELECT list_sort(list(DISTINCT department)) FROM deaths) AS departamentos
    FROM deaths GROUP BY 1
)
SELECT gbd_nombre, departamentos,
       [coalesce(counts[department], 0)::BIGINT FOR department IN departamentos] AS defunciones, total
FROM causes
