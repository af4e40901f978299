-- Errors of the five-receipt average by the length of the forecast.
WITH errors AS (
    SELECT CASE WHEN ma5 <= 3 THEN 'short' WHEN ma5 <= 10 THEN 'medium' ELSE 'long' END AS band,
        lead_days, lead_days - ma5 AS miss
    FROM lagged_lead_averages
)
SELECT band, count(miss) AS row_count, avg(abs(miss)) AS mae,
    avg(100 * abs(miss) / greatest(abs(lead_days), 1)) AS mape,
    avg(miss) FILTER (miss > 0) AS mean_underestimate
FROM (VALUES ('short'), ('medium'), ('long')) bands(band)
LEFT JOIN errors USING (band)
GROUP BY band
