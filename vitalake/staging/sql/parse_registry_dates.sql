-- Uses: decoded_deaths
SELECT anio, anio_registro, anio_ocurrencia, mes_ocurrencia_num, dia_ocurrencia, fecha_ocurrencia,
       source_file
FROM decoded_deaths
