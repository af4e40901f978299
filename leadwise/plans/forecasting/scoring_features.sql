-- Unscaled model inputs for the open order lines.
SELECT po_type, po_no, po_seq, item_id,
    coalesce(without_parentheses(l.item_name), '0') || '_' || coalesce(l.spec, '0') AS name_spec,
    coalesce(order_qty, 0) AS order_qty, h.hist_count IS NOT NULL AS has_history,
    coalesce(ma3, 0) AS ma3, coalesce(ma5, 0) AS ma5, coalesce(promised_log, 0) AS promised_log,
    coalesce(hist_mean, 0) AS hist_mean, coalesce(hist_std, 0) AS hist_std,
    coalesce(hist_count, 0) AS hist_count, coalesce(hist_min, 0) AS hist_min,
    coalesce(hist_max, 0) AS hist_max, coalesce(hist_amount, 0) AS hist_amount,
    coalesce(hist_cv, 0) AS hist_cv
FROM open_po_lines l
LEFT JOIN item_feature_lookup h USING (item_id)
