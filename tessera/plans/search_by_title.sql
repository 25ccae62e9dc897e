WITH cand AS (SELECT movie_id, title FROM movie_catalog WHERE contains(title, 'Night')),
s AS (SELECT movie_id, count(rating)::BIGINT AS num, avg(rating) AS avg FROM ratings
      WHERE movie_id IN (SELECT movie_id FROM cand) GROUP BY movie_id HAVING count(rating) > 1),
j AS (SELECT s.movie_id, cand.title, s.num, s.avg FROM s JOIN cand ON cand.movie_id = s.movie_id)
SELECT movie_id, title, num, avg,
       CAST(row_number() OVER (ORDER BY printf('%.8e', avg)::DOUBLE DESC, movie_id) AS INTEGER) AS rank
FROM j QUALIFY rank <= 20
