-- Every material drawn for a product, its largest issue, and the product's work orders.
WITH sources AS (
    SELECT product_name, string_agg(mo_no, ', ' ORDER BY row_id) AS source_orders
    FROM (SELECT product_name, mo_no, min(row_id) AS row_id FROM current_work_orders GROUP BY ALL)
    GROUP BY product_name
)
SELECT product_name, item_name, item_id, spec, warehouse,
    max(coalesce(issued_qty, 0)) AS max_issued_qty, source_orders
FROM typed_bom_lines
JOIN current_work_orders USING (mo_type, mo_no)
JOIN sources USING (product_name)
WHERE item_name || item_id || spec || warehouse IS NOT NULL
GROUP BY ALL
