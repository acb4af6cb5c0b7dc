-- Uses: feature_table
SELECT if(es_pre_covid, 'pre', 'post') AS periodo, departamento,
       weighted_avg((causa_capitulo = 'COVID-19')::INT, defunciones) AS pct_covid_19,
       weighted_avg((causa_capitulo = 'Infecciosas')::INT, defunciones) AS pct_infecciosas,
       weighted_avg((causa_capitulo = 'Neoplasias')::INT, defunciones) AS pct_neoplasias,
       weighted_avg((causa_capitulo = 'Endocrinas/Metabolicas')::INT, defunciones) AS pct_endocrinas_metabolicas,
       weighted_avg((causa_capitulo = 'Circulatorias')::INT, defunciones) AS pct_circulatorias,
       weighted_avg((causa_capitulo = 'Respiratorias')::INT, defunciones) AS pct_respiratorias,
       weighted_avg((causa_capitulo = 'Digestivas')::INT, defunciones) AS pct_digestivas,
       weighted_avg((causa_capitulo = 'Causas externas')::INT, defunciones) AS pct_causas_externas,
       weighted_avg((causa_capitulo = 'Otras')::INT, defunciones) AS pct_otras
FROM feature_table
GROUP BY 1, 2
