-- Per season and starting field-position band: drives, scoring rate and yards.
WITH latest AS (
    SELECT * FROM drives
    QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY fetched_at DESC) = 1
),
banded AS (
    SELECT *, CASE
        WHEN start_yardline BETWEEN 1 AND 20 THEN '1-20'
        WHEN start_yardline BETWEEN 21 AND 40 THEN '21-40'
        WHEN start_yardline BETWEEN 41 AND 60 THEN '41-60'
        WHEN start_yardline BETWEEN 61 AND 80 THEN '61-80'
        WHEN start_yardline BETWEEN 81 AND 99 THEN '81-99'
    END AS start_band
    FROM latest
)
SELECT season, start_band, count(*) AS drives, count(*) FILTER (WHERE scoring) AS scoring_drives,
    (count(*) FILTER (WHERE scoring))::DOUBLE / count(*) AS scoring_rate, avg(yards)::DOUBLE AS avg_yards
FROM banded GROUP BY season, start_band
