WITH m AS (SELECT DISTINCT movie_id AS k, token AS v FROM (SELECT movie_id, token FROM (SELECT movie_id, user_id, tagged_at,
           unnest(regexp_split_to_array(lower(tag), '[ \t\n*+&/%\-$#''()\[\],.!?;:"]+')) AS token
    FROM movie_tags) WHERE token <> '')),
s AS (SELECT k, count(*) AS n FROM m GROUP BY k HAVING count(*) >= 5),
q AS (SELECT m.k, m.v FROM m JOIN s ON s.k = m.k),
p AS (SELECT a.k AS k1, b.k AS k2, count(*) AS i
      FROM q a JOIN q b ON a.v = b.v AND a.k < b.k GROUP BY a.k, b.k)
SELECT p.k1 AS movie_id_1, p.k2 AS movie_id_2, p.i::BIGINT AS i, (s1.n + s2.n - p.i)::BIGINT AS u,
       p.i::DOUBLE / (s1.n + s2.n - p.i) AS jaccard
FROM p JOIN s s1 ON s1.k = p.k1 JOIN s s2 ON s2.k = p.k2
WHERE 2 * p.i >= s1.n + s2.n - p.i
