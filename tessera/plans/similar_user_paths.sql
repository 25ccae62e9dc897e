WITH f AS (SELECT DISTINCT user_id AS a, follows_id AS b FROM follows),
s AS (SELECT a, count(*) AS n FROM f GROUP BY a),
acct AS (SELECT a, n FROM s ORDER BY n DESC, a LIMIT 1),
i AS (SELECT x.a, count(*) AS i FROM f x JOIN f y ON y.b = x.b
      WHERE y.a = (SELECT a FROM acct) AND x.a <> (SELECT a FROM acct) GROUP BY x.a),
c AS (SELECT i.a, i.i::DOUBLE / (s.n + (SELECT n FROM acct) - i.i) AS j FROM i JOIN s ON s.a = i.a
      WHERE s.n >= 20 AND (SELECT n FROM acct) >= 20),
top AS (SELECT a FROM c ORDER BY printf('%.8e', j)::DOUBLE DESC, a LIMIT 100)
SELECT DISTINCT top.a AS similar_id, f1.b AS mid_id, f2.b AS end_id
FROM top JOIN f f1 ON f1.a = top.a JOIN f f2 ON f2.a = f1.b
WHERE f2.b <> (SELECT a FROM acct)
