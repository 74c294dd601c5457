-- Unusable landed responses of the five feeds, why, and whether the request recovered.
WITH resp AS (
    SELECT 'records' AS feed, response_id, season, request_params, status, body, fetched_at FROM records_responses
    UNION ALL SELECT 'talent' AS feed, response_id, season, request_params, status, body, fetched_at FROM talent_responses
    UNION ALL SELECT 'recruiting' AS feed, response_id, season, request_params, status, body, fetched_at FROM recruiting_responses
    UNION ALL SELECT 'stats' AS feed, response_id, season, request_params, status, body, fetched_at FROM stats_responses
    UNION ALL SELECT 'advanced' AS feed, response_id, season, request_params, status, body, fetched_at FROM advanced_responses
),
classified AS (
    SELECT *,
        CASE WHEN status <> 200 THEN 'status'
             WHEN NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false) THEN 'not_array'
        END AS reason
    FROM resp
)
SELECT b.feed, b.response_id, b.season, b.request_params, b.status, b.reason,
    EXISTS (
        SELECT 1 FROM classified g
        WHERE g.reason IS NULL AND g.feed = b.feed AND g.season = b.season
          AND g.request_params = b.request_params AND g.fetched_at > b.fetched_at
    ) AS recovered
FROM classified b
WHERE b.reason IS NOT NULL
