-- Uses: profiled_deaths
WITH profiles AS (
    SELECT estado_civil, escolaridad, asistencia_medica, tipo_ocurrencia FROM profiled_deaths
    EXCEPT
    SELECT 'Desconocido', 'Desconocido', 'Desconocido', 'Desconocido'
)
SELECT row_number() OVER (ORDER BY profiles)::INT AS id_ine_perfil, * FROM profiles
UNION ALL
SELECT -1, 'Desconocido', 'Desconocido', 'Desconocido', 'Desconocido'
