WITH f AS (SELECT DISTINCT user_id AS a, follows_id AS b FROM follows),
fol AS (SELECT b AS k, count(*) AS n FROM f GROUP BY b),
via AS (SELECT f.a, f.b AS w, fol.n AS wn FROM f JOIN fol ON fol.k = f.b WHERE f.a <> f.b
        QUALIFY row_number() OVER (PARTITION BY f.a ORDER BY fol.n DESC, f.b) = 1),
via_q AS (SELECT * FROM via WHERE wn >= 20),
q AS (SELECT k, n FROM fol WHERE n >= 20),
pairs AS (SELECT x.b AS w, y.b AS x, count(*) AS i FROM f x JOIN f y ON x.a = y.a
          WHERE x.b IN (SELECT w FROM via_q) AND y.b IN (SELECT k FROM q) AND x.b <> y.b
          GROUP BY x.b, y.b),
sc AS (SELECT pairs.w, pairs.x, pairs.i::DOUBLE / (qw.n + qx.n - pairs.i) AS j
       FROM pairs JOIN q qw ON qw.k = pairs.w JOIN q qx ON qx.k = pairs.x),
cand AS (SELECT v.a, v.w, sc.x, sc.j FROM via_q v JOIN sc ON sc.w = v.w
         WHERE sc.x <> v.a AND NOT EXISTS (SELECT 1 FROM f z WHERE z.a = v.a AND z.b = sc.x))
SELECT a AS user_id, w AS via_id, x AS recommended_id, j AS jaccard FROM cand
QUALIFY row_number() OVER (PARTITION BY a ORDER BY printf('%.8e', j)::DOUBLE DESC, x) = 1
