-- Every id of every dimension.
-- Uses: dim_cause, dim_geography, dim_time, dim_registry_profile, dim_estimate_profile, age_bands
SELECT 'dim_cause' AS table_name, 'id_causa' AS id_column, id_causa AS id FROM dim_cause
UNION ALL SELECT 'dim_geography', 'id_geografia', id_geografia FROM dim_geography
UNION ALL SELECT 'dim_time', 'id_tiempo', id_tiempo FROM dim_time
UNION ALL SELECT 'dim_registry_profile', 'id_ine_perfil', id_ine_perfil FROM dim_registry_profile
UNION ALL SELECT 'dim_estimate_profile', 'id_ihme_perfil', id_ihme_perfil FROM dim_estimate_profile
UNION ALL SELECT 'dim_age', 'id_etario', id_etario FROM age_bands
UNION ALL SELECT 'dim_sex', 'id_genero', unnest([0, 1, 2, 3])
UNION ALL SELECT 'dim_source', 'id_source', unnest([1, 2, 3, 4, 5])
