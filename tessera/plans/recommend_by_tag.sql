WITH idx AS (WITH raw AS (
    SELECT movie_id, token AS term FROM (SELECT movie_id, user_id, tagged_at,
           unnest(regexp_split_to_array(lower(tag), '[ \t\n*+&/%\-$#''()\[\],.!?;:"]+')) AS token
    FROM movie_tags)),
c AS (SELECT movie_id, term, count(*) AS f FROM raw WHERE term <> '' GROUP BY movie_id, term),
nd AS (SELECT count(DISTINCT movie_id) AS n_docs FROM c),
dn AS (SELECT term, count(*) AS n FROM c GROUP BY term),
tf AS (SELECT movie_id, term, f, max(f) OVER (PARTITION BY movie_id) AS f_max FROM c)
SELECT tf.movie_id, tf.term, tf.f::BIGINT AS f, tf.f_max::BIGINT AS f_max, tf.f / tf.f_max AS tf,
       dn.n::BIGINT AS n, log2((SELECT n_docs FROM nd)::DOUBLE / dn.n) AS idf,
       (tf.f / tf.f_max) * log2((SELECT n_docs FROM nd)::DOUBLE / dn.n) AS tf_idf
FROM tf JOIN dn ON dn.term = tf.term),
j AS (SELECT idx.movie_id, c.title, idx.tf_idf FROM idx JOIN movie_catalog c ON c.movie_id = idx.movie_id
      WHERE idx.term = 'funny' AND idx.f_max >= 10)
SELECT movie_id, title, tf_idf,
       CAST(row_number() OVER (ORDER BY printf('%.8e', tf_idf)::DOUBLE DESC, title, movie_id) AS INTEGER) AS rank
FROM j QUALIFY rank <= 10
