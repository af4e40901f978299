-- Every shortage with its colour and arrival dates.
SELECT plan_row_id, bom_row_id, work_order, r.item_id, planned_start,
    coalesce(c.colour, 'grey') AS colour, coalesce(demand_no = anchor_no, false) AS is_anchor,
    if(c.colour != 'grey', eta, NULL) AS eta,
    if(c.colour != 'grey' OR demand_no = stop_no, candidate_eta, NULL) AS candidate_eta
FROM material_requirements r
LEFT JOIN coloured_candidates c USING (plan_row_id, bom_row_id)
LEFT JOIN order_proposals p ON p.item_id = r.item_id
WHERE is_short
