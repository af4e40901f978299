-- Fourteen inputs as z-scores over all clean receipts; a constant input gives 0.
WITH inputs AS (
    SELECT row_id, ma3, ma5, history.* EXCLUDE (row_id, item_name, order_qty)
    FROM lagged_lead_averages
    JOIN receipt_history_features history USING (row_id)
)
SELECT row_id,
    coalesce(
        (COLUMNS(* EXCLUDE row_id) - avg(COLUMNS(* EXCLUDE row_id)) OVER ())
            / nullif(stddev_pop(COLUMNS(* EXCLUDE row_id)) OVER (), 0),
        0
    ) AS "z_\0"
FROM inputs
