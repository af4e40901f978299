-- Plan rows that are neither produced nor started.
SELECT row_id AS plan_row_id, work_order, planned_start, product_name, process_name
FROM typed_production_plan
WHERE production_status = '未生產' AND execution_status = '未開始'
