-- Current drives whose clocks are incomplete or inconsistent.
WITH latest AS (
    SELECT * FROM drives
    QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY fetched_at DESC) = 1
),
flagged AS (
    SELECT drive_id, season,
        CASE
            WHEN NOT (((start_time['minutes'] * 60 + start_time['seconds']) IS NOT NULL) AND ((end_time['minutes'] * 60 + end_time['seconds']) IS NOT NULL) AND ((elapsed['minutes'] * 60 + elapsed['seconds']) IS NOT NULL)) THEN 'incomplete'
            WHEN (start_time['minutes'] * 60 + start_time['seconds']) - (elapsed['minutes'] * 60 + elapsed['seconds']) <> (end_time['minutes'] * 60 + end_time['seconds']) THEN 'mismatch'
        END AS issue
    FROM latest
)
SELECT * FROM flagged WHERE issue IS NOT NULL
