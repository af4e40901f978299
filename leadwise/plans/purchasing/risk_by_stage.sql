-- Mean and spread of each name's delay after each cleaning stage.
SELECT stage_no, item_name, count(*) AS receipt_count, avg(delay_days) AS delay_mean,
    stddev_samp(delay_days) AS delay_std
FROM stage_survivors
WHERE stage_no >= 0
GROUP BY stage_no, item_name
HAVING count(*) >= 2
