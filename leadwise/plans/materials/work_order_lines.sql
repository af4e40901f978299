-- BOM lines of known work orders; `stock` is null unless the item is a purchased one.
SELECT b.*, mo_type || '-' || mo_no AS work_order, stock
FROM typed_bom_lines b
SEMI JOIN current_work_orders USING (mo_type, mo_no)
LEFT JOIN purchased_items USING (item_id)
