-- Uses: staged_registry
SELECT anio_ocurrencia AS anio, coalesce(mes_ocurrencia_num, 0) AS mes, anio_ocurrencia <= 2019 AS es_pre_covid,
       translate(dep_ocurrencia, 'áéíóúÁÉÍÓÚ', 'aeiouAEIOU') AS departamento,
       CASE WHEN cie10_code LIKE 'U07%' THEN 'COVID-19'
            WHEN cie10_code[1] IN ('A', 'B') THEN 'Infecciosas'
            WHEN cie10_code[1] IN ('C', 'D') THEN 'Neoplasias'
            WHEN cie10_code[1] = 'E' THEN 'Endocrinas/Metabolicas'
            WHEN cie10_code[1] = 'I' THEN 'Circulatorias'
            WHEN cie10_code[1] = 'J' THEN 'Respiratorias'
            WHEN cie10_code[1] = 'K' THEN 'Digestivas'
            WHEN cie10_code[1] BETWEEN 'V' AND 'Y' THEN 'Causas externas'
            ELSE 'Otras' END AS causa_capitulo,
       if(sexo IN ('Hombre', 'Mujer'), sexo, 'Desconocido') AS sexo,
       categoria_etaria AS grupo_edad, count(*) AS defunciones
FROM staged_registry
WHERE anio_ocurrencia IS NOT NULL AND dep_ocurrencia IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6, 7
