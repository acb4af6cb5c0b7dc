-- Uses: seasonal_forecast
SELECT anio, p[1] AS pred_01, p[2] AS pred_02, p[3] AS pred_03, p[4] AS pred_04, p[5] AS pred_05, p[6] AS pred_06,
       p[7] AS pred_07, p[8] AS pred_08, p[9] AS pred_09, p[10] AS pred_10, p[11] AS pred_11, p[12] AS pred_12, pred_anual
FROM (SELECT anio, pred_anual, list(defunciones_pred ORDER BY mes) AS p FROM seasonal_forecast GROUP BY ALL)
