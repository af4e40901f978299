-- Shares of the planners' verdicts over all steps, and over the started ones.
SELECT population, cause, count(*) AS step_count,
    count(*) / sum(count(*)) OVER (PARTITION BY population) AS share
FROM (
    SELECT unnest(if(process_status != '未開始', ['before', 'after'], ['before'])) AS population,
        CASE
            WHEN material_flag = '是' THEN if(labour_flag = '是', 'both', 'material_only')
            ELSE if(labour_flag = '是', 'labour_only', 'none')
        END AS cause
    FROM typed_process_log
)
GROUP BY population, cause
