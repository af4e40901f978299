-- Control figures of the three published tables.
SELECT 'master_report' AS table_name, count(*) AS row_count, count(DISTINCT item_id) AS item_count,
    coalesce(sum(required_qty), 0)::BIGINT AS control_total
FROM master_report
UNION ALL
SELECT 'order_proposals', count(*), count(DISTINCT item_id), coalesce(sum(order_qty), 0)::BIGINT
FROM order_proposals
UNION ALL
SELECT 'item_delay_stats', count(*), count(DISTINCT item_name),
    coalesce(sum(receipt_count), 0)::BIGINT
FROM item_delay_stats
