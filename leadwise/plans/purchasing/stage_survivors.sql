-- The survivors of each cleaning stage, one after the other; stage -1 is all facts.
SELECT -1 AS stage_no, item_id, item_name, delay_days FROM receipt_facts
UNION ALL
SELECT 0, item_id, item_name, delay_days FROM measured_receipts
UNION ALL
SELECT 1, item_id, item_name, delay_days FROM measured_receipts JOIN purchased_items USING (item_id)
UNION ALL
SELECT 2, item_id, item_name, delay_days FROM eligible_receipts
UNION ALL
SELECT 3, item_id, item_name, delay_days FROM supported_receipts
UNION ALL
SELECT 4, item_id, item_name, delay_days FROM clean_receipts
