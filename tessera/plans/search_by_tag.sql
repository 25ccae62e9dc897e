SELECT movie_id, title FROM movie_catalog
WHERE movie_id IN (SELECT movie_id FROM movie_tags WHERE contains(tag, 'Funny') OR contains(tag, 'funny'))
