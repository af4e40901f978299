-- Each item's demands in 30-day batches from its first one.
WITH batches AS (
    SELECT item_id, batch_no, count(*) AS demand_count, sum(demand_qty)::BIGINT AS batch_qty,
        min(need_date) AS first_need_date, max(need_date) AS last_need_date
    FROM (
        SELECT *,
            ((need_date - min(need_date) OVER (PARTITION BY item_id)) // 30 + 1)::INT AS batch_no
        FROM shortage_demands
    )
    GROUP BY item_id, batch_no
)
SELECT batches.*, rule_lead(batch_qty) AS lead_days, first_need_date - lead_days AS order_by_date,
    order_by_date < DATE '2026-03-02' AS is_overdue
FROM batches
LEFT JOIN item_feature_lookup USING (item_id)
