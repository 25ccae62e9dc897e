WITH l AS (SELECT DISTINCT movie_id AS k, user_id AS v FROM ratings WHERE rating >= 4.0),
s AS (SELECT k, count(*) AS n FROM l GROUP BY k),
m AS (SELECT k, n FROM s ORDER BY n DESC, k LIMIT 1),
c AS (SELECT s.k, s.n FROM s WHERE s.n >= 10 AND s.k <> (SELECT k FROM m)),
hit AS (SELECT l.k, count(*) AS i FROM l JOIN l a ON a.v = l.v
        WHERE a.k = (SELECT k FROM m) AND l.k <> a.k GROUP BY l.k),
nb AS (SELECT c.k AS movie_id, coalesce(hit.i, 0) AS i, c.n + (SELECT n FROM m) - coalesce(hit.i, 0) AS u
       FROM c LEFT JOIN hit ON hit.k = c.k)
SELECT movie_id, i::BIGINT AS i, u::BIGINT AS u, i::DOUBLE / u AS jaccard FROM nb
