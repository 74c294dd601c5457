-- Teams whose conference differs from the previous season's.
WITH records_cur AS (
    SELECT body
    FROM records_responses
    WHERE status = 200
      AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
    QUALIFY row_number() OVER (
        PARTITION BY season, request_params ORDER BY fetched_at DESC, response_id DESC) = 1
),
records_obj AS (
    SELECT unnest(from_json(body, '["json"]')) AS o FROM records_cur
),
records AS (
    SELECT TRY_CAST(o->>'$.year' AS BIGINT) AS year,
        TRY_CAST(o->>'$.teamId' AS BIGINT) AS teamId,
        o->>'$.team' AS team,
        o->>'$.conference' AS conference,
        o->>'$.division' AS division,
        TRY_CAST(o->>'$.expectedWins' AS DOUBLE) AS expectedWins,
        o->>'$.classification' AS classification,
        TRY_CAST(o->>'$.total.games' AS BIGINT) AS totalgames,
        TRY_CAST(o->>'$.total.wins' AS BIGINT) AS totalwins,
        TRY_CAST(o->>'$.total.losses' AS BIGINT) AS totallosses,
        TRY_CAST(o->>'$.total.ties' AS BIGINT) AS totalties,
        TRY_CAST(o->>'$.conferenceGames.games' AS BIGINT) AS conferencegames,
        TRY_CAST(o->>'$.conferenceGames.wins' AS BIGINT) AS conferencewins,
        TRY_CAST(o->>'$.conferenceGames.losses' AS BIGINT) AS conferencelosses,
        TRY_CAST(o->>'$.conferenceGames.ties' AS BIGINT) AS conferenceties,
        TRY_CAST(o->>'$.homeGames.games' AS BIGINT) AS homegames,
        TRY_CAST(o->>'$.homeGames.wins' AS BIGINT) AS homewins,
        TRY_CAST(o->>'$.homeGames.losses' AS BIGINT) AS homelosses,
        TRY_CAST(o->>'$.homeGames.ties' AS BIGINT) AS hometies,
        TRY_CAST(o->>'$.awayGames.games' AS BIGINT) AS awaygames,
        TRY_CAST(o->>'$.awayGames.wins' AS BIGINT) AS awaywins,
        TRY_CAST(o->>'$.awayGames.losses' AS BIGINT) AS awaylosses,
        TRY_CAST(o->>'$.awayGames.ties' AS BIGINT) AS awayties
    FROM records_obj
),
per_year AS (SELECT team, year, min(conference) AS conference FROM records GROUP BY team, year)
SELECT cur.team, cur.year, prev.conference AS from_conference, cur.conference AS to_conference
FROM per_year cur JOIN per_year prev ON prev.team = cur.team AND prev.year = cur.year - 1
WHERE cur.conference IS DISTINCT FROM prev.conference
