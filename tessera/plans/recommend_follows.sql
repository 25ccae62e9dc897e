WITH f AS (SELECT DISTINCT user_id AS a, follows_id AS b FROM follows),
s AS (SELECT a, count(*) AS n FROM f GROUP BY a),
q AS (SELECT a, n FROM s WHERE n >= 20),
e AS (SELECT f.a, f.b AS v FROM f JOIN q qa ON qa.a = f.a JOIN q qv ON qv.a = f.b WHERE f.a <> f.b),
i AS (SELECT e.a, e.v, count(y.b) AS i
      FROM e JOIN f x ON x.a = e.a LEFT JOIN f y ON y.a = e.v AND y.b = x.b GROUP BY e.a, e.v),
j AS (SELECT i.a, i.v, i.i::DOUBLE / (qa.n + qv.n - i.i) AS jaccard
      FROM i JOIN q qa ON qa.a = i.a JOIN q qv ON qv.a = i.v),
best AS (SELECT * FROM j QUALIFY row_number() OVER (PARTITION BY a ORDER BY printf('%.8e', jaccard)::DOUBLE DESC, v) = 1)
SELECT best.a AS user_id, best.v AS via_id, f.b AS recommended_id, best.jaccard
FROM best JOIN f ON f.a = best.v
WHERE f.b <> best.a AND NOT EXISTS (SELECT 1 FROM f z WHERE z.a = best.a AND z.b = f.b)
