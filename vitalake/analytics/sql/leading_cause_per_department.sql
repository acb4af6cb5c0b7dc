-- Uses: staged_registry
WITH counts AS (
    SELECT translate(dep_ocurrencia, 'áéíóúÁÉÍÓÚ', 'aeiouAEIOU') AS departamento, gbd_nombre,
           count(*) AS defunciones
    FROM staged_registry WHERE dep_ocurrencia IS NOT NULL GROUP BY ALL
), totalled AS (
    SELECT *, sum(defunciones) OVER (PARTITION BY departamento)::BIGINT AS department_deaths FROM counts
)
SELECT *, 100 * defunciones / department_deaths AS share_pct
FROM totalled
WHERE gbd_nombre IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY departamento ORDER BY defunciones DESC, gbd_nombre) = 1
