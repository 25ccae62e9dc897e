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
      WHERE e.chart_time < b.t_end OR e.chart_time = b.t0),
vocab AS (SELECT item_id, row_number() OVER (ORDER BY item_id) - 1 AS idx FROM (SELECT DISTINCT item_id FROM w)),
means AS (SELECT item_id, avg(value_num) AS m FROM w GROUP BY item_id),
firsts AS (SELECT hadm_id, item_id, value_num AS v FROM w WHERE value_num IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY hadm_id, item_id ORDER BY chart_time, row_id) = 1),
adm AS (SELECT hadm_id, min(subject_id) AS subject_id,
               CAST(min(CASE WHEN has_caregiver THEN 1 ELSE 0 END) AS INTEGER) AS coverage,
               (epoch_us(max(chart_time)) - epoch_us(min(chart_time))) / 3600000000.0 AS los_hours
        FROM w GROUP BY hadm_id),
grid AS (SELECT a.hadm_id, v.idx, coalesce(f.v, m.m, 0.0) AS x
         FROM adm a CROSS JOIN vocab v
         LEFT JOIN firsts f ON f.hadm_id = a.hadm_id AND f.item_id = v.item_id
         LEFT JOIN means m ON m.item_id = v.item_id),
feats AS (SELECT adm.hadm_id, adm.subject_id, list(grid.x ORDER BY grid.idx) AS features, adm.coverage, adm.los_hours
          FROM adm JOIN grid ON grid.hadm_id = adm.hadm_id
          GROUP BY adm.hadm_id, adm.subject_id, adm.coverage, adm.los_hours)
SELECT hadm_id, subject_id, features, coverage, los_hours FROM feats
