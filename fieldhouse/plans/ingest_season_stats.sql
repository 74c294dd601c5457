-- Long season statistics of current usable responses.
WITH stats_cur AS (
    SELECT body
    FROM stats_responses
    WHERE status = 200
      AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
    QUALIFY row_number() OVER (
        PARTITION BY season, request_params ORDER BY fetched_at DESC, response_id DESC) = 1
),
stats_obj AS (
    SELECT unnest(from_json(body, '["json"]')) AS o FROM stats_cur
),
stats AS (
    SELECT TRY_CAST(o->>'$.season' AS BIGINT) AS season, o->>'$.team' AS team,
        o->>'$.conference' AS conference, o->>'$.statName' AS statName,
        TRY_CAST(o->>'$.statValue' AS DOUBLE) AS statValue
    FROM stats_obj
)
SELECT * FROM stats
