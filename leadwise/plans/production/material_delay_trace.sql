-- Each start blamed on material against every receipt of its work order's materials.
WITH starts AS (
    SELECT work_order, planned_start, actual_start, count(*) AS step_count
    FROM process_delay_attribution
    WHERE is_material_delay AND work_order IS NOT NULL
    GROUP BY ALL
),
materials AS (
    SELECT DISTINCT work_order, item_id FROM work_order_lines WHERE stock IS NOT NULL
)
SELECT work_order, planned_start, actual_start, step_count,
    count(DISTINCT m.item_id) AS material_count, count(f.row_id) AS late_receipt_count,
    count(DISTINCT f.item_id) AS late_item_count, max(receipt_date) AS last_arrival,
    first(f.item_id ORDER BY receipt_date DESC NULLS LAST, f.item_id) AS last_item_id
FROM starts
LEFT JOIN materials m USING (work_order)
LEFT JOIN receipt_facts f ON f.item_id = m.item_id AND due_date <= planned_start
    AND receipt_date > planned_start AND receipt_date <= actual_start
GROUP BY ALL
