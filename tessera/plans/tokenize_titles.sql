SELECT movie_id, word FROM (SELECT movie_id, unnest(regexp_split_to_array(title, ' \([0-9]{4}\)| ')) AS word
    FROM movie_catalog) WHERE word <> ''
