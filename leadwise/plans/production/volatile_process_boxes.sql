-- Box-plot figures of material delay for the ten most volatile processes.
WITH delays AS (FROM entered_delays WHERE cause = 'material' AND is_started),
places AS (
    SELECT (row_number() OVER (ORDER BY round(delay_std, 6) DESC, process_name))::INT AS place,
        process_name, delay_std
    FROM process_risk_stats
    QUALIFY place <= 10
),
boxes AS (
    SELECT places.*, count(*) AS row_count, quantile_cont(days, 0.25) AS q1,
        quantile_cont(days, 0.5) AS median, quantile_cont(days, 0.75) AS q3
    FROM places
    JOIN delays USING (process_name)
    GROUP BY ALL
),
points AS (
    SELECT boxes.*, days, days BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM boxes
    JOIN delays USING (process_name)
)
SELECT * EXCLUDE (days, inside), min(days) FILTER (inside) AS low_whisker,
    max(days) FILTER (inside) AS high_whisker, count(*) FILTER (NOT inside) AS outlier_count
FROM points
GROUP BY ALL
