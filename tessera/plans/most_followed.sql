SELECT follows_id AS user_id, count(*)::BIGINT AS in_degree,
       CAST(row_number() OVER (ORDER BY count(*) DESC, follows_id) AS INTEGER) AS rank
FROM follows GROUP BY follows_id QUALIFY rank <= 10
