-- The processes furthest from "always on time" on either side, and those nearest to it.
SELECT segment,
    (row_number() OVER (
        PARTITION BY segment
        ORDER BY round(origin_dist, 6) * if(segment = 'core', 1, -1), process_name
    ))::INT AS place,
    process_name, step_count, delay_mean, delay_std, origin_dist
FROM (
    SELECT *, unnest(['core', if(round(delay_mean, 6) > 0, 'delayed', 'early')]) AS segment
    FROM process_risk_stats
)
QUALIFY place <= if(segment = 'core', 5, 10)
