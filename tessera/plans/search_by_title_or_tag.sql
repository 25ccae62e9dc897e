SELECT movie_id, title FROM movie_catalog
WHERE contains(title, 'Night')
   OR movie_id IN (SELECT movie_id FROM movie_tags WHERE contains(tag, 'Night') OR contains(tag, 'night'))
