SELECT subject_id, item_id, count(DISTINCT row_id)::BIGINT AS events
FROM chart_events GROUP BY subject_id, item_id
