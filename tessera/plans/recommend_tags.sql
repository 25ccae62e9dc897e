WITH m AS (SELECT movie_id FROM movie_tags GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 1),
tok AS (SELECT movie_id, user_id, token FROM (SELECT movie_id, user_id, tagged_at,
           unnest(regexp_split_to_array(lower(tag), '[ \t\n*+&/%\-$#''()\[\],.!?;:"]+')) AS token
    FROM movie_tags) WHERE token <> ''),
sets AS (SELECT DISTINCT token, movie_id FROM tok),
sz AS (SELECT token, count(*) AS n FROM sets GROUP BY token),
own AS (SELECT token, count(DISTINCT user_id) AS w FROM tok WHERE movie_id = (SELECT movie_id FROM m) GROUP BY token),
cand AS (SELECT token FROM sz WHERE token NOT IN (SELECT token FROM own)),
inter AS (SELECT a.token AS t, b.token AS c, count(*) AS i FROM sets a JOIN sets b ON a.movie_id = b.movie_id
          WHERE a.token IN (SELECT token FROM own) AND b.token NOT IN (SELECT token FROM own)
          GROUP BY a.token, b.token),
sc AS (SELECT inter.c, sum(own.w * (inter.i::DOUBLE / (st.n + sc2.n - inter.i))) AS score
       FROM inter JOIN own ON own.token = inter.t JOIN sz st ON st.token = inter.t JOIN sz sc2 ON sc2.token = inter.c
       GROUP BY inter.c),
scored AS (SELECT cand.token AS tag, coalesce(sc.score, 0.0) AS score FROM cand LEFT JOIN sc ON sc.c = cand.token
           WHERE EXISTS (SELECT 1 FROM own))
SELECT tag, score, CAST(row_number() OVER (ORDER BY printf('%.8e', score)::DOUBLE DESC, tag) AS INTEGER) AS rank
FROM scored QUALIFY rank <= 5
