-- The started steps with their computed delay flags.
SELECT work_order, process_name, process_status, planned_start, planned_end, actual_start,
    actual_end, start_delay_days, is_material_delay, planned_workdays, actual_workdays,
    is_labour_delay
FROM measured_steps
WHERE is_started
