SELECT tag, count(*)::BIGINT AS uses, list_sort(list(DISTINCT movie_id)) AS movie_ids,
       max(tagged_at) AS last_tagged_at
FROM movie_tags WHERE tag IS NOT NULL GROUP BY tag
