-- Cleaning stage 3: the name has at least three receipts.
SELECT *
FROM eligible_receipts
QUALIFY count(*) OVER (PARTITION BY item_name) >= 3
