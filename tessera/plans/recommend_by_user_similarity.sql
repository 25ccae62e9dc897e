WITH u AS (SELECT user_id FROM ratings GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1),
rated AS (SELECT DISTINCT user_id, movie_id FROM ratings),
seen AS (SELECT movie_id FROM ratings WHERE user_id = (SELECT user_id FROM u)
         UNION SELECT movie_id FROM movie_tags WHERE user_id = (SELECT user_id FROM u)),
best AS (SELECT user_id, movie_id, max(rating) AS rating FROM ratings
         WHERE rating IS NOT NULL AND user_id <> (SELECT user_id FROM u)
           AND movie_id NOT IN (SELECT movie_id FROM seen)
         GROUP BY user_id, movie_id),
pick AS (SELECT user_id, movie_id, rating FROM best
         QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id) = 1),
su AS (SELECT count(*) AS n FROM rated WHERE user_id = (SELECT user_id FROM u)),
sv AS (SELECT user_id, count(*) AS n FROM rated GROUP BY user_id),
inter AS (SELECT r.user_id, count(*) AS i FROM rated r JOIN rated a ON a.movie_id = r.movie_id
          WHERE a.user_id = (SELECT user_id FROM u) GROUP BY r.user_id),
sc AS (SELECT p.user_id, p.movie_id, p.rating,
              coalesce(inter.i, 0)::DOUBLE / (sv.n + (SELECT n FROM su) - coalesce(inter.i, 0)) AS jaccard
       FROM pick p JOIN sv ON sv.user_id = p.user_id LEFT JOIN inter ON inter.user_id = p.user_id)
SELECT user_id, movie_id, rating, jaccard,
       CAST(row_number() OVER (ORDER BY printf('%.8e', jaccard)::DOUBLE DESC, user_id) AS INTEGER) AS rank
FROM sc QUALIFY rank <= 10
