-- What each process needs of each material, over the work orders that have both.
WITH needs AS (
    SELECT mo_type || '-' || mo_no AS work_order, item_id, sum(coalesce(required_qty, 0)) AS need
    FROM typed_bom_lines
    GROUP BY ALL
)
SELECT process_name, item_id, count(*) AS work_order_count, round(sum(need), 6) AS total_need,
    round(max(need), 6) AS max_need
FROM (SELECT DISTINCT work_order, process_name FROM typed_production_plan)
JOIN needs USING (work_order)
WHERE process_name IS NOT NULL AND item_id IS NOT NULL
GROUP BY process_name, item_id
