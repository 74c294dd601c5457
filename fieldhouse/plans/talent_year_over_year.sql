-- Each school's talent against its previous season.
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
),
numeric AS (
    SELECT year, school, TRY_CAST(talent AS DOUBLE) AS talent FROM talent
    WHERE TRY_CAST(talent AS DOUBLE) IS NOT NULL AND NOT isnan(TRY_CAST(talent AS DOUBLE))
),
per_year AS (SELECT school, year, max(talent) AS talent FROM numeric GROUP BY school, year)
SELECT cur.school, cur.year, cur.talent, prev.talent AS prev_talent, cur.talent - prev.talent AS change
FROM per_year cur LEFT JOIN per_year prev ON prev.school = cur.school AND prev.year = cur.year - 1
