WITH members AS (
    SELECT split_part(passenger_id, '_', 1) AS group_id, home_planet, destination,
           count(home_planet) OVER (PARTITION BY group_id, home_planet) AS planet_votes,
           count(destination) OVER (PARTITION BY group_id, destination) AS destination_votes
    FROM (${stream_merge_updates})
)
SELECT group_id, count(*) AS group_size,
       first(home_planet ORDER BY planet_votes DESC, home_planet) AS home_planet,
       first(destination ORDER BY destination_votes DESC, destination) AS destination
FROM members GROUP BY group_id
