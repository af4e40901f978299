-- Stock against pending needs and open orders, per purchased item.
WITH needs AS (
    SELECT item_id, sum(required_qty) AS needed,
        min(planned_start) FILTER (is_short) AS first_short_date
    FROM material_requirements
    GROUP BY item_id
),
supplies AS (SELECT item_id, sum(trunc(order_qty)) AS ordered FROM open_po_lines GROUP BY item_id)
SELECT item_id, stock, coalesce(needed, 0)::BIGINT AS required_qty,
    coalesce(ordered, 0)::BIGINT AS open_qty, stock - required_qty + open_qty AS balance,
    greatest(0, -balance) AS to_buy_qty, first_short_date
FROM purchased_items
LEFT JOIN needs USING (item_id)
LEFT JOIN supplies USING (item_id)
