WITH v AS (
    SELECT (epoch_us(max(chart_time)) - epoch_us(min(chart_time))) / 3600000000.0 AS x
    FROM chart_events WHERE chart_time IS NOT NULL GROUP BY hadm_id),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi FROM v),
c AS (SELECT n, lo, hi, CAST(ceil(2 * cbrt(n)) AS BIGINT) AS c0 FROM s),
k AS (SELECT n, lo, hi,
             CASE WHEN hi = lo THEN 1
                  WHEN c0 - 1 >= 1 AND (c0 - 1) * (c0 - 1) * (c0 - 1) >= 8 * n THEN c0 - 1
                  WHEN c0 * c0 * c0 < 8 * n THEN c0 + 1
                  ELSE c0 END AS k
      FROM c),
w AS (SELECT n, lo, hi, k, (hi - lo) / k AS w FROM k),
b0 AS (SELECT unnest(range(0, k)) AS i, lo, hi, w FROM w),
b AS (SELECT CAST(i AS INTEGER) AS bin, lo + i * w AS lower,
             CASE WHEN w = 0 THEN hi ELSE lo + (i + 1) * w END AS upper FROM b0),
h AS (SELECT CASE WHEN w.w = 0 THEN 0 ELSE least(floor((v.x - w.lo) / w.w), w.k - 1) END AS bin,
             count(*) AS cnt
      FROM v, w GROUP BY 1)
SELECT b.bin, b.lower, b.upper, coalesce(h.cnt, 0)::BIGINT AS admissions
FROM b LEFT JOIN h ON h.bin = b.bin
