-- Each open order line's arrival against the first shortage that is pegged to it.
WITH claims AS (
    SELECT po_type, po_no, po_seq, item_id, arrival, supply_qty, count(need_date) AS need_count,
        coalesce(sum(pegged_qty), 0)::BIGINT AS pegged_qty,
        coalesce(sum(pegged_qty) FILTER (need_date < arrival), 0)::BIGINT AS late_qty,
        min(if(need_date < DATE '2026-03-02', DATE '2026-03-02', need_date)) AS wanted_date
    FROM expected_supplies
    LEFT JOIN supply_pegging USING (po_type, po_no, po_seq, item_id, arrival)
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN need_count = 0 THEN 'unclaimed'
        WHEN arrival > wanted_date THEN 'expedite'
        WHEN arrival + 30 < wanted_date THEN 'defer'
        ELSE 'keep'
    END AS action
FROM claims
