-- Uses: seasonal_forecast
SELECT anio, max(pred_anual) AS defunciones_pred, sum(lim_inf)::BIGINT AS lim_inf, sum(lim_sup)::BIGINT AS lim_sup
FROM seasonal_forecast
GROUP BY 1
