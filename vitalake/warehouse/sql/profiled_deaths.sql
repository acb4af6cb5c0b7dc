-- Staged deaths with their profile in its preferred spelling.
-- Uses: staged_registry
SELECT * REPLACE (
    coalesce(trim(if(ends_with(estado_civil, '(a)'), estado_civil[:-4], estado_civil), ' '),
             'Desconocido') AS estado_civil,
    CASE escolaridad WHEN 'Básico' THEN 'Básica' WHEN 'Ninguno' THEN 'Ninguna'
         ELSE coalesce(escolaridad, 'Desconocido') END AS escolaridad,
    coalesce(asistencia_medica, 'Desconocido') AS asistencia_medica,
    coalesce(tipo_ocurrencia, 'Desconocido') AS tipo_ocurrencia)
FROM staged_registry
