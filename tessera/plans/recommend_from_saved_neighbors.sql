WITH neighbors AS (WITH pairs AS (WITH m AS (SELECT DISTINCT movie_id AS k, user_id AS v FROM ratings WHERE rating >= 4.0),
s AS (SELECT k, count(*) AS n FROM m GROUP BY k HAVING count(*) >= 10),
q AS (SELECT m.k, m.v FROM m JOIN s ON s.k = m.k),
p AS (SELECT a.k AS k1, b.k AS k2, count(*) AS i
      FROM q a JOIN q b ON a.v = b.v AND a.k < b.k GROUP BY a.k, b.k)
SELECT p.k1 AS a, p.k2 AS b, p.i::BIGINT AS i, (s1.n + s2.n - p.i)::BIGINT AS u,
       p.i::DOUBLE / (s1.n + s2.n - p.i) AS jaccard
FROM p JOIN s s1 ON s1.k = p.k1 JOIN s s2 ON s2.k = p.k2),
d AS (SELECT a AS movie_id, b AS neighbor_id, jaccard FROM pairs
      UNION ALL SELECT b, a, jaccard FROM pairs)
SELECT movie_id,
       CAST(row_number() OVER (PARTITION BY movie_id ORDER BY printf('%.8e', jaccard)::DOUBLE DESC, neighbor_id) AS INTEGER) AS rank,
       neighbor_id, jaccard
FROM d QUALIFY rank <= 10),
liked AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE rating >= 4.0),
seen AS (SELECT user_id, movie_id FROM ratings UNION SELECT user_id, movie_id FROM movie_tags),
scored AS (SELECT l.user_id, n.neighbor_id AS movie_id, sum(n.jaccard) AS score
           FROM liked l JOIN neighbors n ON n.movie_id = l.movie_id WHERE l.user_id IS NOT NULL GROUP BY ALL)
SELECT user_id, movie_id, score,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY printf('%.8e', score)::DOUBLE DESC, movie_id) AS INTEGER) AS rank
FROM scored c WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = c.user_id AND s.movie_id = c.movie_id)
QUALIFY rank <= 10
