-- Order lines of purchased items with nothing delivered.
SELECT po_type, po_no, po_seq, item_id, item_name, spec, order_qty,
    coalesce(delivered_qty, 0) AS delivered_qty, order_date, due_date
FROM purchase_order_sheet
SEMI JOIN purchased_items USING (item_id)
WHERE coalesce(delivered_qty, 0) <= 0
