-- Eight top lists of item names.
WITH stats AS (SELECT *, round(delay_mean, 6) AS mean FROM item_delay_stats),
entries (list_name, length, item_name, metric, receipt_count) AS (
    SELECT 'late_mean', 15, item_name, delay_mean, receipt_count FROM stats WHERE mean > 0
    UNION ALL
    SELECT 'highest_mean', 15, item_name, delay_mean, receipt_count FROM stats
    UNION ALL
    SELECT 'risk', 15, item_name, origin_dist, receipt_count FROM stats
    UNION ALL
    SELECT 'risk_late', 10, item_name, origin_dist, receipt_count FROM stats WHERE mean > 1
    UNION ALL
    SELECT 'risk_early', 10, item_name, origin_dist, receipt_count FROM stats WHERE mean < -1
    UNION ALL
    SELECT 'volatile', 15, item_name, delay_std, receipt_count FROM stats
    UNION ALL
    SELECT 'late_total', 15, item_name, total_days, receipt_count FROM stats WHERE mean > 0
    UNION ALL
    SELECT 'early_total', 15, item_name, total_days, receipt_count FROM stats WHERE mean <= 0
)
SELECT list_name,
    (row_number() OVER (
        PARTITION BY list_name
        ORDER BY round(metric, 6) * if(list_name = 'early_total', 1, -1) NULLS LAST, item_name
    ))::INT AS place,
    item_name, metric, receipt_count
FROM entries
QUALIFY place <= length
