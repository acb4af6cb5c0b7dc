-- Uses: staged_registry
SELECT dep_ocurrencia, mun_ocurrencia, cie10_code, id_etario,
       if(sexo IN ('Hombre', 'Mujer'), sexo, 'Desconocido') AS sexo_nombre,
       if(count(*) >= 5, count(*), NULL) AS defunciones, count(*) < 5 AS sensitive_cell_flag
FROM staged_registry
GROUP BY ALL
