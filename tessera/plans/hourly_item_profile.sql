WITH e AS (SELECT DISTINCT row_id, subject_id, item_id, chart_time FROM chart_events
           WHERE chart_time IS NOT NULL),
p AS (SELECT DISTINCT subject_id, item_id FROM e),
c AS (SELECT subject_id, item_id, CAST(hour(chart_time) AS INTEGER) AS hour, count(*) AS n
      FROM e GROUP BY subject_id, item_id, hour(chart_time)),
hrs AS (SELECT CAST(unnest(range(0, 24)) AS INTEGER) AS hour)
SELECT p.subject_id, p.item_id, hrs.hour, coalesce(c.n, 0)::BIGINT AS events
FROM p CROSS JOIN hrs
LEFT JOIN c ON c.subject_id = p.subject_id AND c.item_id = p.item_id AND c.hour = hrs.hour
