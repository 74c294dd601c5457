-- Final running totals per season and offense over latest drive versions.
WITH latest AS (
    SELECT * FROM drives
    QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY fetched_at DESC) = 1
)
SELECT season, offense, count(*) AS drives, count(*) FILTER (WHERE scoring) AS scoring_drives,
    sum(yards)::BIGINT AS yards
FROM latest GROUP BY season, offense
