-- The short requirements, each with the quantity it lacks.
SELECT *,
    cum_shortage - lag(cum_shortage, 1, 0) OVER (
        PARTITION BY item_id ORDER BY planned_start NULLS LAST, work_order, plan_row_id, bom_row_id
    ) AS unmet_qty
FROM material_requirements
WHERE is_short
