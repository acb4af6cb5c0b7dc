-- Uses: view_national, country_members, year_members
SELECT defunciones, tasa_por_100k, id_geografia, 3 AS id_source, id_tiempo
FROM view_national
JOIN country_members USING (pais_iso3)
JOIN year_members ON anio = anio_ocurrencia
