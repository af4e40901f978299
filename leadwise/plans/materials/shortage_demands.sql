-- Dated shortages, each with its own quantity.
SELECT plan_row_id, bom_row_id, work_order, item_id, item_name, spec,
    row_number() OVER in_order AS demand_no, planned_start AS need_date,
    cum_shortage - lag(cum_shortage, 1, 0) OVER in_order AS demand_qty
FROM material_requirements
WHERE is_short AND planned_start IS NOT NULL
WINDOW in_order AS (
    PARTITION BY item_id ORDER BY planned_start, work_order, plan_row_id, bom_row_id
)
