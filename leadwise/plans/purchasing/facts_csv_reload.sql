-- A trip through CSV changes nothing.
SELECT row_id, po_type, po_no, po_seq, item_id, item_name, spec, order_qty, order_date, due_date,
    receipt_date, lead_days, promised_days, delay_days
FROM receipt_facts
