SELECT hadm_id, min(subject_id) AS subject_id,
       (epoch_us(max(chart_time)) - epoch_us(min(chart_time))) / 3600000000.0 AS los_hours
FROM chart_events WHERE chart_time IS NOT NULL GROUP BY hadm_id
