-- Recruiting rows of current usable responses, points as delivered text.
WITH recruiting_cur AS (
    SELECT body
    FROM recruiting_responses
    WHERE status = 200
      AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
    QUALIFY row_number() OVER (
        PARTITION BY season, request_params ORDER BY fetched_at DESC, response_id DESC) = 1
),
recruiting_obj AS (
    SELECT unnest(from_json(body, '["json"]')) AS o FROM recruiting_cur
),
recruiting AS (
    SELECT TRY_CAST(o->>'$.year' AS BIGINT) AS year, TRY_CAST(o->>'$.rank' AS BIGINT) AS rank,
        o->>'$.team' AS team, o->>'$.points' AS points
    FROM recruiting_obj
)
SELECT * FROM recruiting
