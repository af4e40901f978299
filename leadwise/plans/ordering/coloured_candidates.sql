-- Each candidate with its item's anchor and stop, and the colour that follows from them.
WITH anchored AS (
    SELECT *, min(demand_no) FILTER (candidate_eta <= need_date) OVER item AS anchor_no,
        arg_min(need_date, demand_no) FILTER (candidate_eta <= need_date) OVER item AS anchor_date
    FROM order_candidates
    WINDOW item AS (PARTITION BY item_id)
),
stopped AS (
    SELECT *,
        min(demand_no) FILTER (demand_no > anchor_no AND candidate_eta > anchor_date)
            OVER (PARTITION BY item_id) AS stop_no
    FROM anchored
)
SELECT *,
    if(demand_no >= stop_no, 'grey', if(demand_no >= anchor_no, 'yellow', 'red')) AS colour
FROM stopped
