-- Shares of late, early and on-time deliveries in three populations.
SELECT population, ['early', 'on_time', 'late'][sign(delay_days) + 2] AS delivery_status,
    count(*) AS receipt_count, count(*) / sum(count(*)) OVER (PARTITION BY population) AS share
FROM (
    SELECT unnest(['before', 'after']) AS population, delay_days FROM clean_receipts
    UNION ALL
    SELECT 'before', delay_days FROM removed_receipts
    UNION ALL
    SELECT 'after_2025', delay_days FROM clean_receipts WHERE year(document_date) = 2025
)
GROUP BY population, delivery_status
