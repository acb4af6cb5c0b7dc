-- The cleaned value of every coded column of every raw death, with its dictionary block.
-- Uses: numbered_deaths
WITH blocks(source_column, staged_name, variable) AS (
    VALUES ('depreg', 'dep_registro', 'Departamento de registro'),
           ('mupreg', 'mun_registro', 'Municipio de registro'),
           ('mesreg', 'mes_registro', 'Mes de registro'),
           ('depocu', 'dep_ocurrencia', 'Departamento de ocurrencia'),
           ('mupocu', 'mun_ocurrencia', 'Municipio de ocurrencia'),
           ('sexo', 'sexo', 'Sexo del difunto(a)'),
           ('mesocu', 'mes_ocurrencia', 'Mes de ocurrencia'),
           ('perdif', 'periodo_edad', 'Periodo de edad del difunto(a)'),
           ('ecidif', 'estado_civil', 'Estado civil del difunto(a)'),
           ('escodif', 'escolaridad', 'Escolaridad del difunto(a)'),
           ('ciuodif', 'ocupacion', 'Ocupación (Subgrupos CIUO-08) del difunto(a)'),
           ('nacdif', 'nacionalidad', 'Nacionalidad del difunto(a)'),
           ('predif', 'pais_residencia', 'Pais de residencia del difunto(a)'),
           ('dredif', 'dep_residencia', 'Departamento de residencia del difunto(a)'),
           ('mredif', 'mun_residencia', 'Municipio de residencia del difunto(a)'),
           ('asist', 'asistencia_medica', 'Asistencia recibida'),
           ('ocur', 'tipo_ocurrencia', 'Sitio de ocurrencia')
), cells AS (
    SELECT death_no, anio, source_column,
           nullif(trim(regexp_replace(cell, '[ \t-\r\xA0\x{FEFF}]+', ' ', 'g'), ' '), '') AS codigo
    FROM numbered_deaths UNPIVOT INCLUDE NULLS (cell FOR source_column IN (
        depreg, mupreg, mesreg, depocu, mupocu, sexo, mesocu, perdif, ecidif, escodif, ciuodif,
        nacdif, predif, dredif, mredif, asist, ocur))
)
FROM cells JOIN blocks USING (source_column)
