-- Near-term demands, with the arrival of an order that covers the item up to each.
WITH pool AS (
    SELECT plan_row_id, bom_row_id, item_id, demand_no, need_date, demand_qty,
        (sum(demand_qty) OVER (PARTITION BY item_id ORDER BY demand_no))::BIGINT AS cum_qty
    FROM shortage_demands
    WHERE need_date <= DATE '2026-03-02' + 30
)
SELECT pool.*, rule_lead(cum_qty) AS lead_days, DATE '2026-03-02' + lead_days AS candidate_eta
FROM pool
LEFT JOIN item_feature_lookup USING (item_id)
