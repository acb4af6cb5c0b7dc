-- Uses: monthly_forecasts
SELECT anio, mes, defunciones_pred,
       defunciones_pred - 100 * round_even(sigma / 100, 0)::BIGINT AS lim_inf,
       defunciones_pred + 100 * round_even(sigma / 100, 0)::BIGINT AS lim_sup,
       sum(defunciones_pred) OVER (PARTITION BY anio)::BIGINT AS pred_anual,
       sigma, r2, 'nueva_normalidad_2022_2024' AS escenario
FROM monthly_forecasts
WHERE causa_capitulo = ''
