-- Items that run short when quantities keep their fractions.
WITH balances AS (
    SELECT item_id, work_order, planned_start, row_number() OVER in_order AS position,
        coalesce(on_hand, 0)::DECIMAL(20, 6)
            - sum(coalesce(required_qty, 0)::DECIMAL(20, 6)) OVER in_order AS balance
    FROM pending_plan
    JOIN work_order_lines USING (work_order)
    JOIN purchased_items USING (item_id)
    WINDOW in_order AS (
        PARTITION BY item_id ORDER BY planned_start NULLS LAST, work_order, plan_row_id, row_id
    )
),
flagged AS (
    SELECT *,
        balance < least(0, min(balance) OVER (
            PARTITION BY item_id ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )) AS is_short
    FROM balances
)
SELECT item_id, count(*) AS need_count, count(*) FILTER (is_short) AS short_count,
    -min(balance)::DOUBLE AS shortage_qty,
    first(work_order ORDER BY position) FILTER (is_short) AS first_work_order,
    first(planned_start ORDER BY position) FILTER (is_short) AS first_short_date
FROM flagged
GROUP BY item_id
HAVING short_count > 0
