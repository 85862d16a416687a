-- Each race's distinct contenders, with the place where they are first listed.
WITH listed AS (
    SELECT race_id, unnest(contenders) AS contender, generate_subscripts(contenders, 1) AS place FROM races
)
SELECT race_id, contender, min(place) AS place FROM listed WHERE contender IS NOT NULL GROUP BY ALL
