-- Per season and defense: drives faced, scoring drives allowed and yards allowed.
WITH latest AS (
    SELECT * FROM drives
    QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY fetched_at DESC) = 1
)
SELECT season, defense, count(*) AS drives_faced,
    count(*) FILTER (WHERE scoring) AS scoring_drives_allowed,
    (count(*) FILTER (WHERE scoring))::DOUBLE / count(*) AS scoring_rate_allowed,
    avg(yards)::DOUBLE AS avg_yards_allowed
FROM latest GROUP BY season, defense
