SELECT tag, count(*)::BIGINT AS uses FROM movie_tags WHERE tag IS NOT NULL GROUP BY tag
