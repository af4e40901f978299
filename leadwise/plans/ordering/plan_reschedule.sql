-- The needs moved by their work order's shift, with each item's stock consumed in the new order.
WITH moved AS (
    SELECT plan_row_id, bom_row_id, work_order, item_id, required_qty,
        greatest(suggested_start - w.planned_start, 0)::INT AS shift_days,
        r.planned_start AS old_start, r.planned_start + shift_days AS new_start,
        is_short AS was_short, stock
    FROM material_requirements r
    JOIN work_order_readiness w USING (work_order)
    JOIN purchased_items USING (item_id)
),
placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY item_id ORDER BY new_start NULLS LAST, work_order, plan_row_id, bom_row_id
    ) AS position
    FROM moved
),
balances AS (
    SELECT *, stock - sum(required_qty) OVER (PARTITION BY item_id ORDER BY position) AS balance
    FROM placed
),
shortages AS (
    SELECT *, greatest(0, -min(balance) OVER (PARTITION BY item_id ORDER BY position)) AS unmet
    FROM balances
)
SELECT plan_row_id, bom_row_id, work_order, item_id, required_qty, shift_days, old_start, new_start,
    was_short, (balance + unmet)::BIGINT AS stock_after,
    lag(balance + unmet, 1, stock) OVER (PARTITION BY item_id ORDER BY position) < required_qty
        AS is_short,
    unmet::BIGINT AS cum_shortage
FROM shortages
