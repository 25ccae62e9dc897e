SELECT user_id, count(*)::BIGINT AS out_degree,
       CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INTEGER) AS rank
FROM follows GROUP BY user_id QUALIFY rank <= 10
