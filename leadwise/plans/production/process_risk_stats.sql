-- Mean and spread of entered material delay per process.
SELECT process_name, count(*) AS step_count, avg(days) AS delay_mean,
    stddev_samp(days) AS delay_std, sqrt(delay_mean ** 2 + delay_std ** 2) AS origin_dist
FROM entered_delays
WHERE cause = 'material' AND is_started AND process_name IS NOT NULL
GROUP BY process_name
HAVING count(*) >= 2
