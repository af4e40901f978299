-- Clean receipts per delay.
SELECT delay_days, count(*) AS receipt_count
FROM clean_receipts
GROUP BY delay_days
