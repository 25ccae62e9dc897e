SELECT user_id, movie_id, rating, rated_at FROM ratings
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                           ORDER BY rated_at DESC NULLS LAST, rating DESC NULLS LAST) = 1
