WITH s AS (SELECT subject_id FROM chart_events GROUP BY subject_id
           ORDER BY count(*) DESC, subject_id LIMIT 1)
SELECT * FROM chart_events WHERE subject_id = (SELECT subject_id FROM s)
