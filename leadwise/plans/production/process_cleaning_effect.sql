-- Mean entered delay per cause over all steps, and over the started ones.
SELECT cause, count(days) AS count_before, avg(days) AS mean_before,
    count(days) FILTER (is_started) AS count_after, avg(days) FILTER (is_started) AS mean_after
FROM (VALUES ('material'), ('labour')) causes(cause)
LEFT JOIN entered_delays USING (cause)
GROUP BY cause
