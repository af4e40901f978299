-- Box-plot figures of delay for the names on three of the top lists.
WITH boxes AS (
    SELECT list_name, place, item_name, count(*) AS row_count,
        quantile_cont(delay_days, 0.25) AS q1, quantile_cont(delay_days, 0.5) AS median,
        quantile_cont(delay_days, 0.75) AS q3
    FROM delivery_risk_report
    JOIN clean_receipts USING (item_name)
    WHERE list_name IN ('risk_late', 'risk_early', 'volatile')
    GROUP BY list_name, place, item_name
),
points AS (
    SELECT boxes.*, delay_days::DOUBLE AS days,
        days BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM boxes
    JOIN clean_receipts USING (item_name)
)
SELECT * EXCLUDE (days, inside), min(days) FILTER (inside) AS low_whisker,
    max(days) FILTER (inside) AS high_whisker, count(*) FILTER (NOT inside) AS outlier_count
FROM points
GROUP BY ALL
