-- Started steps counted by their computed delay flags.
SELECT (SELECT count(*) FROM process_log) AS log_count, count(*) AS started_count,
    count(*) FILTER (is_material_delay) AS material_count,
    count(*) FILTER (is_labour_delay) AS labour_count,
    count(*) FILTER (is_material_delay AND is_labour_delay) AS both_count,
    count(*) FILTER (NOT (is_material_delay OR is_labour_delay)) AS none_count
FROM process_delay_attribution
