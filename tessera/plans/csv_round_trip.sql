SELECT user_id, movie_id, tag, tagged_at FROM movie_tags
