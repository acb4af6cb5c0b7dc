-- Uses: decoded_deaths
SELECT edadif, periodo_edad, edad, es_menor_de_1_anio, id_etario, grupo_edad, categoria_etaria
FROM decoded_deaths
