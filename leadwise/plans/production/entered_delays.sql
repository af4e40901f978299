-- The hand-entered days of delay, one row per step and cause.
SELECT process_name, coalesce(process_status != '未開始', false) AS is_started,
    unnest(['material', 'labour']) AS cause,
    unnest([coalesce(material_delay_days, 0), coalesce(labour_delay_days, 0)]) AS days
FROM typed_process_log
