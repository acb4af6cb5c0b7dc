-- Uses: monthly_forecasts
SELECT departamento, causa_capitulo, anio, mes, defunciones_pred,
       defunciones_pred - round_even(sigma, 0)::BIGINT AS lim_inf,
       defunciones_pred + round_even(sigma, 0)::BIGINT AS lim_sup
FROM monthly_forecasts
WHERE causa_capitulo <> ''
