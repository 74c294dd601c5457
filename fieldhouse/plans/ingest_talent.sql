-- Talent composite rows of current usable responses, talent as delivered text.
WITH talent_cur AS (
    SELECT body
    FROM talent_responses
    WHERE status = 200
      AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
    QUALIFY row_number() OVER (
        PARTITION BY season, request_params ORDER BY fetched_at DESC, response_id DESC) = 1
),
talent_obj AS (
    SELECT unnest(from_json(body, '["json"]')) AS o FROM talent_cur
),
talent AS (
    SELECT TRY_CAST(o->>'$.year' AS BIGINT) AS year, o->>'$.school' AS school, o->>'$.talent' AS talent
    FROM talent_obj
)
SELECT * FROM talent
