-- The whole units that each open order line brings, and when they come under the rule's lead times.
SELECT po_type, po_no, po_seq, item_id,
    greatest(coalesce(order_date, DATE '2026-03-02') + rule_lead(supply_qty), DATE '2026-03-02')
        AS arrival,
    supply_qty
FROM (SELECT *, trunc(order_qty)::BIGINT AS supply_qty FROM open_po_lines)
LEFT JOIN item_feature_lookup USING (item_id)
WHERE supply_qty > 0
