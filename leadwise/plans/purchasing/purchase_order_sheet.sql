-- Current order lines under their current headers; a header without lines stands alone.
SELECT po_type, po_no, po_seq, order_date, item_id, item_name, spec, order_qty, delivered_qty,
    due_date, confirmed_date
FROM current_po_headers
LEFT JOIN current_po_lines USING (po_type, po_no)
