-- Final failure log of the five response streams.
WITH resp AS (
    SELECT 'records' AS feed, response_id, season, request_params, status, body, fetched_at FROM records_responses
    UNION ALL SELECT 'talent' AS feed, response_id, season, request_params, status, body, fetched_at FROM talent_responses
    UNION ALL SELECT 'recruiting' AS feed, response_id, season, request_params, status, body, fetched_at FROM recruiting_responses
    UNION ALL SELECT 'stats' AS feed, response_id, season, request_params, status, body, fetched_at FROM stats_responses
    UNION ALL SELECT 'advanced' AS feed, response_id, season, request_params, status, body, fetched_at FROM advanced_responses
)
SELECT feed, response_id, season, request_params, status,
    CASE WHEN status <> 200 THEN 'status' ELSE 'not_array' END AS reason
FROM resp
WHERE status <> 200 OR NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false)
