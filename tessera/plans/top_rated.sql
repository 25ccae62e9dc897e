WITH s AS (SELECT movie_id, count(rating)::BIGINT AS num, avg(rating) AS avg
           FROM ratings GROUP BY movie_id HAVING count(rating) > 10),
j AS (SELECT s.movie_id, c.title, s.num, s.avg FROM s JOIN movie_catalog c ON c.movie_id = s.movie_id)
SELECT movie_id, title, num, avg,
       CAST(row_number() OVER (ORDER BY printf('%.8e', avg)::DOUBLE DESC, movie_id) AS INTEGER) AS rank
FROM j QUALIFY rank <= 20
