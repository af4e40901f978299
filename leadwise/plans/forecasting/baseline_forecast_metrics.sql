-- Errors of the promise and of the two moving averages.
WITH forecasts AS (
    SELECT c.lead_days::DOUBLE AS a, unnest(['promise', 'ma3', 'ma5']) AS predictor,
        unnest([promised_days, ma3, ma5]) AS f
    FROM clean_receipts c
    JOIN lagged_lead_averages USING (row_id)
)
SELECT predictor, count(a) AS row_count, sqrt(avg((a - f) ** 2)) AS rmse, avg(abs(a - f)) AS mae,
    1 - avg((a - f) ** 2) / nullif(var_pop(a), 0) AS r2,
    100 * avg(abs(a - f) / greatest(abs(a), 1)) AS adjusted_mape,
    sum(abs(a - f)) / nullif(sum(abs(a)), 0) AS wape,
    avg(if(a = 0 AND f = 0, 0, abs(a - f) / ((abs(a) + abs(f)) / 2))) AS smape
FROM (VALUES ('promise'), ('ma3'), ('ma5')) predictors(predictor)
LEFT JOIN forecasts USING (predictor)
GROUP BY predictor
