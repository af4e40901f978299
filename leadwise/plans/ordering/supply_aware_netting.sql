-- Dated needs against the open orders that arrive by their date.
WITH supplied AS (
    SELECT plan_row_id, bom_row_id, item_id, planned_start, is_short, cum_shortage,
        (
            SELECT coalesce(sum(supply_qty), 0)::BIGINT
            FROM expected_supplies s
            WHERE s.item_id = r.item_id AND arrival <= planned_start
        ) AS arrived_qty
    FROM material_requirements r
    WHERE planned_start IS NOT NULL
)
SELECT *, greatest(0, cum_shortage - arrived_qty) AS uncovered_qty,
    if(is_short, if(uncovered_qty = 0, 'open_order', 'uncovered'), 'stock') AS coverage
FROM supplied
