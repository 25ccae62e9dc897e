WITH e AS (SELECT DISTINCT row_id, subject_id, item_id FROM chart_events WHERE chart_time IS NOT NULL),
t AS (SELECT subject_id, item_id, count(*) AS total FROM e GROUP BY subject_id, item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY total DESC) AS rn FROM t),
cut AS (SELECT subject_id, greatest(coalesce(max(CASE WHEN rn = 11 THEN total END), 1), 1) AS cut
        FROM r GROUP BY subject_id),
l AS (SELECT t.subject_id,
             CASE WHEN t.total > cut.cut THEN CAST(t.item_id AS VARCHAR) ELSE 'Others' END AS item,
             t.total
      FROM t JOIN cut ON cut.subject_id = t.subject_id
      UNION ALL
      SELECT subject_id, 'Others', 0 FROM cut)
SELECT subject_id, item, sum(total)::BIGINT AS events FROM l GROUP BY subject_id, item
