select cast(date_trunc('month', rated_at) as date) as month, movie_id, count(*) as ratings,
       count(*) filter (where received_at > rated_at + interval 1 hour) as late_ratings,
       count(*) filter (where received_at > rated_at + interval 1 hour) / count(*) as late_share
from rating_deliveries where rated_at is not null
group by all
