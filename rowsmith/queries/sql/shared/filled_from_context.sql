-- The rows of "members", with group sizes, after the sleeper fill and the group fill.
SELECT * EXCLUDE (planet_votes, destination_votes) REPLACE (
           ${sleeper_amounts},
           coalesce(home_planet, first(home_planet) OVER (
               PARTITION BY dataset, group_id ORDER BY planet_votes DESC, home_planet
           )) AS home_planet,
           coalesce(destination, first(destination) OVER (
               PARTITION BY dataset, group_id ORDER BY destination_votes DESC, destination
           )) AS destination
       ),
       count(*) OVER (PARTITION BY dataset, group_id) AS group_size
FROM (
    SELECT *,
           count(home_planet) OVER (PARTITION BY dataset, group_id, home_planet) AS planet_votes,
           count(destination) OVER (PARTITION BY dataset, group_id, destination)
               AS destination_votes
    FROM members
)
