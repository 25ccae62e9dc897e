SELECT tag, list_sort(list(DISTINCT movie_id)) AS movie_ids FROM movie_tags WHERE tag IS NOT NULL GROUP BY tag
