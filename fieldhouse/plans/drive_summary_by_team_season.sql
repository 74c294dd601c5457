-- Per season and offense: drive counts, scoring rate, averages over current drives.
WITH latest AS (
    SELECT * FROM drives
    QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY fetched_at DESC) = 1
)
SELECT season, offense, count(*) AS drives,
    count(*) FILTER (WHERE scoring) AS scoring_drives,
    (count(*) FILTER (WHERE scoring))::DOUBLE / count(*) AS scoring_rate,
    avg(yards)::DOUBLE AS avg_yards, avg(plays)::DOUBLE AS avg_plays,
    sum(plays)::BIGINT AS total_plays,
    avg((elapsed['minutes'] * 60 + elapsed['seconds']))::DOUBLE AS avg_elapsed_seconds
FROM latest
GROUP BY season, offense
