-- The time members that stand for a whole year.
-- Uses: dim_time
SELECT id_tiempo, anio_ocurrencia AS anio FROM dim_time WHERE mes_ocurrencia_num = 0
