-- Each item's delivery history in one row.
WITH history AS (
    SELECT item_id, first(item_name ORDER BY order_date, row_id) AS item_name,
        first(spec ORDER BY order_date, row_id) FILTER (spec IS NOT NULL) AS spec,
        count(*) AS hist_count, avg(lead_days) AS hist_mean,
        coalesce(stddev_samp(lead_days), 0) AS hist_std,
        min(lead_days) AS hist_min, max(lead_days) AS hist_max,
        hist_std / if(hist_mean = 0, 1, hist_mean) AS hist_cv,
        sum(coalesce(order_qty, 0)) AS hist_amount, median(coalesce(order_qty, 0)) AS typical_qty,
        median(promised_days) AS promised_median,
        ln(1 + greatest(promised_median, 0)) AS promised_log,
        list_avg(list(lead_days ORDER BY order_date DESC, row_id DESC)[1:3]) AS ma3,
        list_avg(list(lead_days ORDER BY order_date DESC, row_id DESC)[1:5]) AS ma5
    FROM clean_receipts
    GROUP BY item_id
)
SELECT *, item_name || '_' || coalesce(spec, 'nan') AS name_spec
FROM history
