-- How many BOM lines each pending plan row finds, in full or by its bare number.
WITH counted AS (
    SELECT plan_row_id, work_order, planned_start,
        (SELECT count(*) FROM work_order_lines WHERE work_order = p.work_order) AS bom_line_count,
        (SELECT count(stock) FROM work_order_lines WHERE work_order = p.work_order)
            AS in_scope_count,
        (SELECT count(*) FROM work_order_lines WHERE mo_no = p.work_order) AS bare_match_count
    FROM pending_plan p
)
SELECT *,
    CASE
        WHEN in_scope_count > 0 THEN 'covered'
        WHEN bom_line_count > 0 THEN 'out_of_scope'
        WHEN bare_match_count > 0 THEN 'bare_number'
        ELSE 'no_bom'
    END AS outcome
FROM counted
