WITH e AS (SELECT DISTINCT * FROM chart_events)
SELECT hadm_id, min(subject_id) AS subject_id, min(chart_time) AS first_time, max(chart_time) AS last_time,
       (epoch_us(max(chart_time)) - epoch_us(min(chart_time))) / 3600000000.0 AS los_hours,
       count(*)::BIGINT AS events, count(DISTINCT item_id)::BIGINT AS items,
       CAST(min(CASE WHEN cg_id IS NULL THEN 0 ELSE 1 END) AS INTEGER) AS coverage
FROM e GROUP BY hadm_id HAVING min(chart_time) IS NOT NULL
