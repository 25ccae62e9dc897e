select user_id, count(*) as tags, count(*) / (select count(*) from movie_tags where tag is not null) as share,
       cast(row_number() over (order by count(*) desc, user_id) as integer) as rank
from movie_tags where tag is not null
group by user_id order by rank limit 10
