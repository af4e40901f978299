-- Every production step with its durations and computed delay flags.
WITH plant_days AS (
    SELECT day, sum((isodow(day) <= 5 AND holiday IS NULL)::INT) OVER (ORDER BY day) AS worked
    FROM weekday_calendar
    LEFT JOIN (SELECT DISTINCT holiday FROM typed_holidays) ON holiday = day
)
SELECT steps.*, coalesce(process_status != '未開始', false) AS is_started,
    (planned_end - planned_start)::INT AS planned_days,
    (actual_end - actual_start)::INT AS actual_days,
    (actual_start - planned_start)::INT AS start_delay_days,
    coalesce(start_delay_days > 0, false) AS is_material_delay,
    if(planned_days >= 0, planned_to.worked - planned_from.worked, 0)::INT AS planned_workdays,
    if(actual_days >= 0, actual_to.worked - actual_from.worked, 0)::INT AS actual_workdays,
    coalesce(process_status = '已完成' AND actual_workdays > planned_workdays, false)
        AS is_labour_delay
FROM typed_process_log steps
LEFT JOIN plant_days planned_from ON planned_from.day = planned_start - 1
LEFT JOIN plant_days planned_to ON planned_to.day = planned_end
LEFT JOIN plant_days actual_from ON actual_from.day = actual_start - 1
LEFT JOIN plant_days actual_to ON actual_to.day = actual_end
