-- Uses: decoded_deaths
SELECT dep_registro, mun_registro, mes_registro, dep_ocurrencia, mun_ocurrencia, sexo,
       mes_ocurrencia, periodo_edad, estado_civil, escolaridad, ocupacion, nacionalidad,
       pais_residencia, dep_residencia, mun_residencia, asistencia_medica, tipo_ocurrencia,
       source_file
FROM decoded_deaths
