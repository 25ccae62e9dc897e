WITH e AS (SELECT DISTINCT * FROM chart_events)
SELECT subject_id, hadm_id, row_id, item_id, chart_time, value_num,
       CASE WHEN error = 1 THEN 'Error' WHEN warning = 1 THEN 'Warning' ELSE 'Normal' END AS status
FROM e WHERE chart_time IS NOT NULL AND value_num IS NOT NULL
