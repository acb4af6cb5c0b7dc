-- Raw deaths with a number each; only identical rows can swap theirs.
SELECT row_number() OVER (ORDER BY registry_deaths) AS death_no, * FROM registry_deaths
