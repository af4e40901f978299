-- Planned and actual durations of all steps.
SELECT work_order, process_name, process_status, planned_start, actual_start, planned_days,
    actual_days, actual_workdays, is_started, is_material_delay
FROM measured_steps
