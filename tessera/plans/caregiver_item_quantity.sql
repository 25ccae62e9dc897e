WITH e AS (SELECT DISTINCT row_id, subject_id, cg_id, item_id, value_num FROM chart_events
           WHERE value_num IS NOT NULL),
s AS (SELECT subject_id, greatest(round((max(value_num) - min(value_num)) / 6.0), 1.0) AS b
      FROM e GROUP BY subject_id)
SELECT e.row_id, e.subject_id, e.cg_id, e.item_id, CAST(s.b * round(e.value_num / s.b) AS BIGINT) AS quantity
FROM e JOIN s ON s.subject_id = e.subject_id
