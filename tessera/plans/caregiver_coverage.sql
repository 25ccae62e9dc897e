WITH e AS (
    SELECT DISTINCT row_id, subject_id, hadm_id, item_id, chart_time, cg_id, value_num
    FROM chart_events WHERE chart_time IS NOT NULL),
t AS (SELECT subject_id, min(chart_time) AS t0, min(chart_time) + INTERVAL 1440 HOUR AS te
      FROM e GROUP BY subject_id),
b AS (SELECT subject_id, t0,
             CASE WHEN date_trunc('hour', te) = te THEN te
                  ELSE date_trunc('hour', te) + INTERVAL 1 HOUR END AS t_end
      FROM t),
w AS (SELECT e.row_id, e.subject_id, e.hadm_id, e.item_id, e.chart_time, e.cg_id, e.value_num,
             e.cg_id IS NOT NULL AS has_caregiver
      FROM e JOIN b ON b.subject_id = e.subject_id
      WHERE e.chart_time < b.t_end OR e.chart_time = b.t0)
SELECT hadm_id, CAST(min(CASE WHEN has_caregiver THEN 1 ELSE 0 END) AS INTEGER) AS coverage
FROM w GROUP BY hadm_id
