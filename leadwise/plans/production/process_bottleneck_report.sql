-- Per cause, the processes with the highest mean delay over their started steps.
WITH means AS (
    SELECT cause, process_name, avg(days) FILTER (is_started) AS mean_after,
        avg(days) AS mean_before, count(*) FILTER (is_started) AS started_count
    FROM entered_delays
    WHERE process_name IS NOT NULL
    GROUP BY cause, process_name
    HAVING started_count > 0
)
SELECT cause,
    (row_number() OVER (PARTITION BY cause ORDER BY round(mean_after, 6) DESC, process_name))::INT
        AS place,
    process_name, mean_after, mean_before, started_count
FROM means
QUALIFY place <= if(cause = 'material', 10, 15)
