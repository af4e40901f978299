-- Each clean receipt with the history of its item name.
SELECT row_id, item_name, coalesce(order_qty, 0) AS order_qty,
    ln(1 + greatest(promised_days, 0)) AS promised_log, receipt_count, delay_mean,
    coalesce(delay_std, 0) AS delay_std, delay_min, delay_max, amount, lead_mean,
    coalesce(lead_std, 0) AS lead_std, lead_min, lead_max, lead_cv
FROM clean_receipts
JOIN item_delay_stats USING (item_name)
