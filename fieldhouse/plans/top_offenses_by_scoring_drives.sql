-- Ten offenses with the most scoring drives per season.
WITH latest AS (
    SELECT * FROM drives
    QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY fetched_at DESC) = 1
),
counts AS (
    SELECT season, offense, count(*) FILTER (WHERE scoring) AS scoring_drives
    FROM latest GROUP BY season, offense
),
ranked AS (
    SELECT season,
        row_number() OVER (PARTITION BY season ORDER BY scoring_drives DESC, offense ASC)::INTEGER AS rank,
        offense, scoring_drives
    FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
