-- Mean lead time of each receipt's three and five predecessors.
SELECT row_id, item_id, order_date, lead_days,
    coalesce(avg(lead_days) OVER (in_order ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0) AS ma3,
    coalesce(avg(lead_days) OVER (in_order ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), 0) AS ma5
FROM clean_receipts
WINDOW in_order AS (PARTITION BY item_id ORDER BY order_date, row_id)
