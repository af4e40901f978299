-- Outcomes foreseen by the five-receipt average, strictly and with a day of grace.
WITH cases AS (
    SELECT grace_days, unnest(['late', 'not_on_time', 'on_time']) AS outcome
    FROM (VALUES (0), (1)) graces(grace_days)
),
overruns AS (
    SELECT unnest([0, 1]) AS grace_days, c.lead_days - promised_days AS actual,
        ma5 - promised_days AS forecast
    FROM clean_receipts c
    JOIN lagged_lead_averages USING (row_id)
),
judged AS (
    SELECT grace_days, outcome,
        if(outcome = 'late', actual > grace_days,
            (actual BETWEEN 0 AND grace_days) = (outcome = 'on_time')) AS occurred,
        if(outcome = 'late', forecast > grace_days,
            (forecast BETWEEN 0 AND grace_days) = (outcome = 'on_time')) AS foreseen
    FROM cases
    LEFT JOIN overruns USING (grace_days)
)
SELECT grace_days, outcome, count(*) FILTER (occurred) AS actual_count,
    count(*) FILTER (occurred AND foreseen) AS hit_count,
    hit_count / nullif(actual_count, 0) AS recall
FROM judged
GROUP BY grace_days, outcome
