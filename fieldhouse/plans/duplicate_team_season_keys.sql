-- Team-season keys delivered more than once per feed.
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
talent_cur AS (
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
recruiting_cur AS (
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
),
stats_cur AS (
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
),
stats_wide AS (
    SELECT season AS year, team AS school, conference,
        coalesce(max(CASE WHEN statName = 'passAttempts' THEN statValue END), 0)::DOUBLE AS passAttempts,
        coalesce(max(CASE WHEN statName = 'passCompletions' THEN statValue END), 0)::DOUBLE AS passCompletions,
        coalesce(max(CASE WHEN statName = 'netPassingYards' THEN statValue END), 0)::DOUBLE AS netPassingYards,
        coalesce(max(CASE WHEN statName = 'passingTDs' THEN statValue END), 0)::DOUBLE AS passingTDs,
        coalesce(max(CASE WHEN statName = 'rushingAttempts' THEN statValue END), 0)::DOUBLE AS rushingAttempts,
        coalesce(max(CASE WHEN statName = 'rushingYards' THEN statValue END), 0)::DOUBLE AS rushingYards,
        coalesce(max(CASE WHEN statName = 'rushingTDs' THEN statValue END), 0)::DOUBLE AS rushingTDs,
        coalesce(max(CASE WHEN statName = 'totalYards' THEN statValue END), 0)::DOUBLE AS totalYards,
        coalesce(max(CASE WHEN statName = 'firstDowns' THEN statValue END), 0)::DOUBLE AS firstDowns,
        coalesce(max(CASE WHEN statName = 'thirdDowns' THEN statValue END), 0)::DOUBLE AS thirdDowns,
        coalesce(max(CASE WHEN statName = 'thirdDownConversions' THEN statValue END), 0)::DOUBLE AS thirdDownConversions,
        coalesce(max(CASE WHEN statName = 'fourthDowns' THEN statValue END), 0)::DOUBLE AS fourthDowns,
        coalesce(max(CASE WHEN statName = 'fourthDownConversions' THEN statValue END), 0)::DOUBLE AS fourthDownConversions,
        coalesce(max(CASE WHEN statName = 'possessionTime' THEN statValue END), 0)::DOUBLE AS possessionTime,
        coalesce(max(CASE WHEN statName = 'turnovers' THEN statValue END), 0)::DOUBLE AS turnovers,
        coalesce(max(CASE WHEN statName = 'fumblesLost' THEN statValue END), 0)::DOUBLE AS fumblesLost,
        coalesce(max(CASE WHEN statName = 'interceptions' THEN statValue END), 0)::DOUBLE AS interceptions,
        coalesce(max(CASE WHEN statName = 'sacks' THEN statValue END), 0)::DOUBLE AS sacks,
        coalesce(max(CASE WHEN statName = 'tacklesForLoss' THEN statValue END), 0)::DOUBLE AS tacklesforLoss,
        coalesce(max(CASE WHEN statName = 'fumblesRecovered' THEN statValue END), 0)::DOUBLE AS fumblesRecovered,
        coalesce(max(CASE WHEN statName = 'passesIntercepted' THEN statValue END), 0)::DOUBLE AS passesIntercepted,
        coalesce(max(CASE WHEN statName = 'interceptionYards' THEN statValue END), 0)::DOUBLE AS interceptionYards,
        coalesce(max(CASE WHEN statName = 'interceptionTDs' THEN statValue END), 0)::DOUBLE AS interceptionTDs,
        coalesce(max(CASE WHEN statName = 'kickReturns' THEN statValue END), 0)::DOUBLE AS kickReturns,
        coalesce(max(CASE WHEN statName = 'kickReturnYards' THEN statValue END), 0)::DOUBLE AS kickReturnYards,
        coalesce(max(CASE WHEN statName = 'kickReturnTDs' THEN statValue END), 0)::DOUBLE AS kickReturnTDs,
        coalesce(max(CASE WHEN statName = 'puntReturns' THEN statValue END), 0)::DOUBLE AS puntReturns,
        coalesce(max(CASE WHEN statName = 'puntReturnYards' THEN statValue END), 0)::DOUBLE AS puntReturnYards,
        coalesce(max(CASE WHEN statName = 'puntReturnTDs' THEN statValue END), 0)::DOUBLE AS puntReturnTDs,
        coalesce(max(CASE WHEN statName = 'penalties' THEN statValue END), 0)::DOUBLE AS penalties,
        coalesce(max(CASE WHEN statName = 'penaltyYards' THEN statValue END), 0)::DOUBLE AS penaltyYards
    FROM stats
    GROUP BY season, team, conference
),
advanced_cur AS (
    SELECT body
    FROM advanced_responses
    WHERE status = 200
      AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
    QUALIFY row_number() OVER (
        PARTITION BY season, request_params ORDER BY fetched_at DESC, response_id DESC) = 1
),
advanced_obj AS (
    SELECT unnest(from_json(body, '["json"]')) AS o FROM advanced_cur
),
advanced AS (
    SELECT TRY_CAST(o->>'$.season' AS BIGINT) AS season, o->>'$.team' AS team,
        o->>'$.conference' AS conference
    FROM advanced_obj
),
keyed AS (
    SELECT 'records' AS feed, year, team FROM records
    UNION ALL SELECT 'talent', year, school FROM talent
    UNION ALL SELECT 'recruiting', year, team FROM recruiting
    UNION ALL SELECT 'stats', year, school FROM stats_wide
    UNION ALL SELECT 'advanced', season, team FROM advanced
)
SELECT feed, year, team, count(*) AS copies
FROM keyed
GROUP BY feed, year, team
HAVING count(*) > 1
