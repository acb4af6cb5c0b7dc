-- The excess of every series, the nation included.
-- Uses: monthly_totals, seasonal_fits
SELECT departamento, causa_capitulo, anio, mes, observado,
       round_even(round(1e6 * (in_2020 + slope * (anio - 2020))) / 1e5, 0) / 10 AS esperado,
       round(observado - esperado, 1) AS exceso, r2
FROM monthly_totals
LEFT JOIN (FROM seasonal_fits WHERE purpose = 'baseline') USING (departamento, causa_capitulo, mes)
