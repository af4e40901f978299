-- The share of receipt lines tied to a dated order.
SELECT count(*) AS line_count, count(order_date) AS matched_count,
    matched_count / nullif(line_count, 0) AS match_rate
FROM receipt_reconcile
