-- Each short item beside the delivery record of its name.
WITH short AS (
    SELECT item_id, sum(demand_qty)::BIGINT AS short_qty,
        count(DISTINCT work_order) AS work_order_count, min(need_date) AS first_need_date
    FROM shortage_demands
    GROUP BY item_id
)
SELECT item_id, item_name, short_qty, work_order_count, first_need_date, delay_mean, delay_std,
    origin_dist,
    CASE
        WHEN item_name IS NULL THEN 'unknown'
        WHEN round(delay_mean, 6) > 1 THEN 'late'
        WHEN round(delay_mean, 6) < -1 THEN 'early'
        ELSE 'punctual'
    END AS record
FROM short
LEFT JOIN item_feature_lookup USING (item_id)
LEFT JOIN item_delay_stats USING (item_name)
