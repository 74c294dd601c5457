-- Final current usable response per feed request, with its object count.
WITH resp AS (
    SELECT 'records' AS feed, response_id, season, request_params, status, body, fetched_at FROM records_responses
    UNION ALL SELECT 'talent' AS feed, response_id, season, request_params, status, body, fetched_at FROM talent_responses
    UNION ALL SELECT 'recruiting' AS feed, response_id, season, request_params, status, body, fetched_at FROM recruiting_responses
    UNION ALL SELECT 'stats' AS feed, response_id, season, request_params, status, body, fetched_at FROM stats_responses
    UNION ALL SELECT 'advanced' AS feed, response_id, season, request_params, status, body, fetched_at FROM advanced_responses
),
usable AS (
    SELECT * FROM resp
    WHERE status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false)
)
SELECT feed, season, request_params, response_id, fetched_at, json_array_length(body)::BIGINT AS objects
FROM usable
QUALIFY row_number() OVER (PARTITION BY feed, season, request_params ORDER BY fetched_at DESC, response_id DESC) = 1
