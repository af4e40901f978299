-- Cleaning stage 0: delay and name are known, and the name is cleaned.
SELECT * REPLACE (without_parentheses(item_name) AS item_name)
FROM receipt_facts
WHERE delay_days IS NOT NULL AND item_name IS NOT NULL
