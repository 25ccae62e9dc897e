SELECT movie_id, user_id, token, tagged_at FROM (SELECT movie_id, user_id, tagged_at,
           unnest(regexp_split_to_array(lower(tag), '[ \t\n*+&/%\-$#''()\[\],.!?;:"]+')) AS token
    FROM movie_tags) WHERE token <> ''
