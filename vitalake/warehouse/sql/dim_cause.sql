-- Uses: cause_members
SELECT id_causa, coalesce(cie10_code, 'N/A') AS cie10_code, coalesce(cie10_nombre, 'No aplica') AS cie10_nombre,
       coalesce(gbd_code, 'N/A') AS gbd_code, coalesce(gbd_nombre, 'No aplica') AS gbd_nombre
FROM (FROM cause_members UNION ALL BY NAME SELECT -1 AS id_causa)
