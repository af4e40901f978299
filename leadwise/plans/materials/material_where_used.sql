-- Each material's first name, and how widely it is used.
SELECT item_id, first(item_name ORDER BY b.row_id) FILTER (item_name IS NOT NULL) AS item_name,
    count(DISTINCT b.item_name) AS name_count, count(*) AS line_count,
    count(DISTINCT (mo_type, mo_no)) AS work_order_count,
    count(DISTINCT product_name) AS product_count
FROM typed_bom_lines b
JOIN current_work_orders USING (mo_type, mo_no)
WHERE item_id IS NOT NULL
GROUP BY item_id
