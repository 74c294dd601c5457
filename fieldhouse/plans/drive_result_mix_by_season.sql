-- Share of each drive result among a season's current drives.
WITH latest AS (
    SELECT * FROM drives
    QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY fetched_at DESC) = 1
),
counts AS (SELECT season, drive_result, count(*) AS drives FROM latest GROUP BY season, drive_result)
SELECT season, drive_result, drives,
    drives::DOUBLE / sum(drives) OVER (PARTITION BY season) AS share
FROM counts
