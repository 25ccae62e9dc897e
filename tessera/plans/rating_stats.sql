SELECT movie_id, count(rating)::BIGINT AS num, avg(rating) AS avg,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM ratings GROUP BY movie_id
