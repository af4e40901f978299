-- Every shortage against every open order line of its item, and what none of them covers.
WITH demands AS (
    SELECT item_id, plan_row_id, bom_row_id, work_order, need_date, demand_qty,
        sum(demand_qty) OVER (PARTITION BY item_id ORDER BY demand_no) AS demanded
    FROM shortage_demands
),
supplies AS (
    SELECT *,
        sum(supply_qty) OVER (PARTITION BY item_id ORDER BY arrival, po_type, po_no, po_seq)
            AS supplied
    FROM expected_supplies
),
covered AS (
    SELECT item_id, plan_row_id, bom_row_id, work_order, need_date, po_type, po_no, po_seq, arrival,
        least(demanded, supplied) - greatest(demanded - demand_qty, supplied - supply_qty) AS units
    FROM demands
    JOIN supplies USING (item_id)
    WHERE units > 0
),
uncovered AS (
    SELECT item_id, plan_row_id, bom_row_id, work_order, need_date,
        any_value(demand_qty) - coalesce(sum(units), 0) AS units
    FROM demands
    LEFT JOIN covered USING (item_id, plan_row_id, bom_row_id, work_order, need_date)
    GROUP BY ALL
)
SELECT * EXCLUDE units, units::BIGINT AS pegged_qty,
    if(arrival < need_date, 0, arrival - need_date)::INT AS days_late
FROM (SELECT * FROM covered UNION ALL BY NAME SELECT * FROM uncovered)
WHERE units > 0
