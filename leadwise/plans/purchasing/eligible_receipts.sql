-- Cleaning stages 1 and 2: a purchased item, and no blanket order.
SELECT *
FROM measured_receipts
SEMI JOIN purchased_items USING (item_id)
WHERE promised_days <= 90
