-- Training-row mean and population deviation (0 replaced by 1) per feature.
-- Extended team-season feature table: records joined to talent, recruiting, advanced metrics and pivoted statistics.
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
        o->>'$.conference' AS conference,
        TRY_CAST(o->>'$.offense.ppa' AS DOUBLE) AS offenseppa,
        TRY_CAST(o->>'$.offense.successRate' AS DOUBLE) AS offensesuccessRate,
        TRY_CAST(o->>'$.offense.explosiveness' AS DOUBLE) AS offenseexplosiveness,
        TRY_CAST(o->>'$.defense.ppa' AS DOUBLE) AS defenseppa,
        TRY_CAST(o->>'$.defense.successRate' AS DOUBLE) AS defensesuccessRate,
        TRY_CAST(o->>'$.defense.explosiveness' AS DOUBLE) AS defenseexplosiveness,
        TRY_CAST(o->>'$.offense.pointsPerOpportunity' AS DOUBLE) AS offensepointsPerOpportunity,
        TRY_CAST(o->>'$.defense.pointsPerOpportunity' AS DOUBLE) AS defensepointsPerOpportunity,
        TRY_CAST(o->>'$.offense.secondLevelYards' AS DOUBLE) AS offensesecondLevelYards,
        TRY_CAST(o->>'$.offense.openFieldYards' AS DOUBLE) AS offenseopenFieldYards,
        TRY_CAST(o->>'$.offense.standardDowns.successRate' AS DOUBLE) AS offensestandardDownssuccessRate,
        TRY_CAST(o->>'$.offense.passingDowns.ppa' AS DOUBLE) AS offensepassingDownsppa,
        TRY_CAST(o->>'$.offense.passingDowns.successRate' AS DOUBLE) AS offensepassingDownssuccessRate,
        TRY_CAST(o->>'$.offense.passingDowns.explosiveness' AS DOUBLE) AS offensepassingDownsexplosiveness,
        TRY_CAST(o->>'$.offense.rushingPlays.ppa' AS DOUBLE) AS offenserushingPlaysppa,
        TRY_CAST(o->>'$.offense.rushingPlays.successRate' AS DOUBLE) AS offenserushingPlayssuccessRate,
        TRY_CAST(o->>'$.offense.rushingPlays.explosiveness' AS DOUBLE) AS offenserushingPlaysexplosiveness,
        TRY_CAST(o->>'$.defense.passingDowns.rate' AS DOUBLE) AS defensepassingDownsrate,
        TRY_CAST(o->>'$.defense.passingDowns.ppa' AS DOUBLE) AS defensepassingDownsppa,
        TRY_CAST(o->>'$.defense.passingDowns.successRate' AS DOUBLE) AS defensepassingDownssuccessRate,
        TRY_CAST(o->>'$.defense.passingDowns.explosiveness' AS DOUBLE) AS defensepassingDownsexplosiveness,
        TRY_CAST(o->>'$.defense.rushingPlays.rate' AS DOUBLE) AS defenserushingPlaysrate,
        TRY_CAST(o->>'$.defense.rushingPlays.ppa' AS DOUBLE) AS defenserushingPlaysppa,
        TRY_CAST(o->>'$.defense.rushingPlays.totalPPA' AS DOUBLE) AS defenserushingPlaystotalPPA,
        TRY_CAST(o->>'$.defense.rushingPlays.successRate' AS DOUBLE) AS defenserushingPlayssuccessRate,
        TRY_CAST(o->>'$.defense.rushingPlays.explosiveness' AS DOUBLE) AS defenserushingPlaysexplosiveness,
        TRY_CAST(o->>'$.defense.passingPlays.rate' AS DOUBLE) AS defensepassingPlaysrate,
        TRY_CAST(o->>'$.defense.passingPlays.ppa' AS DOUBLE) AS defensepassingPlaysppa,
        TRY_CAST(o->>'$.defense.passingPlays.totalPPA' AS DOUBLE) AS defensepassingPlaystotalPPA,
        TRY_CAST(o->>'$.defense.passingPlays.successRate' AS DOUBLE) AS defensepassingPlayssuccessRate
    FROM advanced_obj
),
joined AS (
    SELECT r.year, r.team AS school, r.conference,
        TRY_CAST(t.talent AS FLOAT) AS CompositeTalent,
        TRY_CAST(c.points AS FLOAT) AS RecruitingPoints,
        r.totalgames, r.totalwins, s.firstDowns, s.fourthDownConversions, s.fourthDowns, s.fumblesLost, s.interceptionTDs, s.interceptionYards, s.interceptions, s.kickReturnTDs, s.kickReturnYards, s.kickReturns, s.netPassingYards, s.passAttempts, s.passCompletions, s.passesIntercepted, s.passingTDs, s.penalties, s.penaltyYards, s.possessionTime, s.puntReturnTDs, s.puntReturns, s.rushingAttempts, s.rushingTDs, s.rushingYards, s.sacks, s.tacklesforLoss, s.thirdDownConversions, s.thirdDowns, s.totalYards, s.turnovers,
        a.offenseppa, a.offensesuccessRate, a.offenseexplosiveness, a.defenseppa, a.defensesuccessRate, a.defenseexplosiveness, a.offensepointsPerOpportunity, a.defensepointsPerOpportunity, a.offensesecondLevelYards, a.offenseopenFieldYards, a.offensestandardDownssuccessRate, a.offensepassingDownsppa, a.offensepassingDownssuccessRate, a.offensepassingDownsexplosiveness, a.offenserushingPlaysppa, a.offenserushingPlayssuccessRate, a.offenserushingPlaysexplosiveness, a.defensepassingDownsrate, a.defensepassingDownsppa, a.defensepassingDownssuccessRate, a.defensepassingDownsexplosiveness, a.defenserushingPlaysrate, a.defenserushingPlaysppa, a.defenserushingPlaystotalPPA, a.defenserushingPlayssuccessRate, a.defenserushingPlaysexplosiveness, a.defensepassingPlaysrate, a.defensepassingPlaysppa, a.defensepassingPlaystotalPPA, a.defensepassingPlayssuccessRate
    FROM records r
    LEFT JOIN talent t ON t.year = r.year AND t.school = r.team
    LEFT JOIN recruiting c ON c.year = r.year AND c.team = r.team
    LEFT JOIN advanced a ON a.season = r.year AND a.team = r.team
    LEFT JOIN stats_wide s ON s.year = r.year AND s.school = r.team
),
derived AS (
    SELECT *,
    CASE WHEN totalgames = 0 THEN NULL ELSE totalwins::DOUBLE / totalgames::DOUBLE END AS WinRatio,
    CASE WHEN totalgames = 0 THEN NULL ELSE firstDowns::DOUBLE / totalgames::DOUBLE END AS firstDownsPerGame,
    CASE WHEN fourthDowns = 0 THEN NULL ELSE fourthDownConversions::DOUBLE / fourthDowns::DOUBLE END AS fourthDownRate,
    CASE WHEN totalgames = 0 THEN NULL ELSE interceptionYards::DOUBLE / totalgames::DOUBLE END AS interceptionYardsPerGame,
    CASE WHEN totalgames = 0 THEN NULL ELSE kickReturnYards::DOUBLE / totalgames::DOUBLE END AS kickReturnYardsPerGame,
    CASE WHEN totalgames = 0 THEN NULL ELSE netPassingYards::DOUBLE / totalgames::DOUBLE END AS passingYardsPerGame,
    CASE WHEN totalgames = 0 THEN NULL ELSE rushingYards::DOUBLE / totalgames::DOUBLE END AS rushingYardsPerGame,
    CASE WHEN rushingAttempts = 0 THEN NULL ELSE rushingYards::DOUBLE / rushingAttempts::DOUBLE END AS rushingYardsAvg,
    CASE WHEN passAttempts = 0 THEN NULL ELSE netPassingYards::DOUBLE / passAttempts::DOUBLE END AS passingYardsAvg,
    CASE WHEN passAttempts = 0 THEN NULL ELSE passCompletions::DOUBLE / passAttempts::DOUBLE END AS passRate,
    CASE WHEN totalgames = 0 THEN NULL ELSE sacks::DOUBLE / totalgames::DOUBLE END AS sacksperGame,
    CASE WHEN totalgames = 0 THEN NULL ELSE tacklesforLoss::DOUBLE / totalgames::DOUBLE END AS tacklesperGame,
    CASE WHEN totalgames = 0 THEN NULL ELSE totalYards::DOUBLE / totalgames::DOUBLE END AS YardsPerGame
    FROM joined
),
filled AS (
    SELECT year, school, conference, coalesce(nullif((WinRatio)::DOUBLE, 'NaN'::DOUBLE), 0) AS WinRatio,
        [coalesce(nullif((CompositeTalent)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((RecruitingPoints)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((firstDownsPerGame)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((fourthDownRate)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((interceptionYardsPerGame)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((kickReturnYardsPerGame)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((passingYardsPerGame)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((rushingYardsPerGame)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((rushingYardsAvg)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((passingYardsAvg)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((passRate)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((sacksperGame)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((tacklesperGame)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((YardsPerGame)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((offenseppa)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((offensesuccessRate)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((offenseexplosiveness)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((offensepointsPerOpportunity)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((defenseppa)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((defensesuccessRate)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((defenseexplosiveness)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((defensepointsPerOpportunity)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((offensesecondLevelYards)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((offenseopenFieldYards)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((offensestandardDownssuccessRate)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((offensepassingDownsppa)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((offensepassingDownssuccessRate)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((offensepassingDownsexplosiveness)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((offenserushingPlaysppa)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((offenserushingPlayssuccessRate)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((offenserushingPlaysexplosiveness)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((defensepassingDownsrate)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((defensepassingDownsppa)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((defensepassingDownssuccessRate)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((defensepassingDownsexplosiveness)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((defenserushingPlaysrate)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((defenserushingPlaysppa)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((defenserushingPlaystotalPPA)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((defenserushingPlayssuccessRate)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((defenserushingPlaysexplosiveness)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((defensepassingPlaysrate)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((defensepassingPlaysppa)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((defensepassingPlaystotalPPA)::DOUBLE, 'NaN'::DOUBLE), 0), coalesce(nullif((defensepassingPlayssuccessRate)::DOUBLE, 'NaN'::DOUBLE), 0)] AS features,
        coalesce(nullif((CompositeTalent)::DOUBLE, 'NaN'::DOUBLE), 0) AS talent_filled
    FROM derived
),
rows AS (SELECT year, school, conference, WinRatio, features FROM filled WHERE talent_filled > 0),
train AS (SELECT * FROM rows WHERE year < 2025 AND NOT coalesce(('0x' || substr(md5('42:' || year::VARCHAR || ':' || school), 1, 8))::BIGINT % 100 < 20, false)),
moments AS (
    SELECT 1 AS position, 'CompositeTalent' AS feature, avg(features[1]) AS mean, stddev_pop(features[1]) AS sd FROM train
    UNION ALL SELECT 2 AS position, 'RecruitingPoints' AS feature, avg(features[2]) AS mean, stddev_pop(features[2]) AS sd FROM train
    UNION ALL SELECT 3 AS position, 'firstDownsPerGame' AS feature, avg(features[3]) AS mean, stddev_pop(features[3]) AS sd FROM train
    UNION ALL SELECT 4 AS position, 'fourthDownRate' AS feature, avg(features[4]) AS mean, stddev_pop(features[4]) AS sd FROM train
    UNION ALL SELECT 5 AS position, 'interceptionYardsPerGame' AS feature, avg(features[5]) AS mean, stddev_pop(features[5]) AS sd FROM train
    UNION ALL SELECT 6 AS position, 'kickReturnYardsPerGame' AS feature, avg(features[6]) AS mean, stddev_pop(features[6]) AS sd FROM train
    UNION ALL SELECT 7 AS position, 'passingYardsPerGame' AS feature, avg(features[7]) AS mean, stddev_pop(features[7]) AS sd FROM train
    UNION ALL SELECT 8 AS position, 'rushingYardsPerGame' AS feature, avg(features[8]) AS mean, stddev_pop(features[8]) AS sd FROM train
    UNION ALL SELECT 9 AS position, 'rushingYardsAvg' AS feature, avg(features[9]) AS mean, stddev_pop(features[9]) AS sd FROM train
    UNION ALL SELECT 10 AS position, 'passingYardsAvg' AS feature, avg(features[10]) AS mean, stddev_pop(features[10]) AS sd FROM train
    UNION ALL SELECT 11 AS position, 'passRate' AS feature, avg(features[11]) AS mean, stddev_pop(features[11]) AS sd FROM train
    UNION ALL SELECT 12 AS position, 'sacksperGame' AS feature, avg(features[12]) AS mean, stddev_pop(features[12]) AS sd FROM train
    UNION ALL SELECT 13 AS position, 'tacklesperGame' AS feature, avg(features[13]) AS mean, stddev_pop(features[13]) AS sd FROM train
    UNION ALL SELECT 14 AS position, 'YardsPerGame' AS feature, avg(features[14]) AS mean, stddev_pop(features[14]) AS sd FROM train
    UNION ALL SELECT 15 AS position, 'offenseppa' AS feature, avg(features[15]) AS mean, stddev_pop(features[15]) AS sd FROM train
    UNION ALL SELECT 16 AS position, 'offensesuccessRate' AS feature, avg(features[16]) AS mean, stddev_pop(features[16]) AS sd FROM train
    UNION ALL SELECT 17 AS position, 'offenseexplosiveness' AS feature, avg(features[17]) AS mean, stddev_pop(features[17]) AS sd FROM train
    UNION ALL SELECT 18 AS position, 'offensepointsPerOpportunity' AS feature, avg(features[18]) AS mean, stddev_pop(features[18]) AS sd FROM train
    UNION ALL SELECT 19 AS position, 'defenseppa' AS feature, avg(features[19]) AS mean, stddev_pop(features[19]) AS sd FROM train
    UNION ALL SELECT 20 AS position, 'defensesuccessRate' AS feature, avg(features[20]) AS mean, stddev_pop(features[20]) AS sd FROM train
    UNION ALL SELECT 21 AS position, 'defenseexplosiveness' AS feature, avg(features[21]) AS mean, stddev_pop(features[21]) AS sd FROM train
    UNION ALL SELECT 22 AS position, 'defensepointsPerOpportunity' AS feature, avg(features[22]) AS mean, stddev_pop(features[22]) AS sd FROM train
    UNION ALL SELECT 23 AS position, 'offensesecondLevelYards' AS feature, avg(features[23]) AS mean, stddev_pop(features[23]) AS sd FROM train
    UNION ALL SELECT 24 AS position, 'offenseopenFieldYards' AS feature, avg(features[24]) AS mean, stddev_pop(features[24]) AS sd FROM train
    UNION ALL SELECT 25 AS position, 'offensestandardDownssuccessRate' AS feature, avg(features[25]) AS mean, stddev_pop(features[25]) AS sd FROM train
    UNION ALL SELECT 26 AS position, 'offensepassingDownsppa' AS feature, avg(features[26]) AS mean, stddev_pop(features[26]) AS sd FROM train
    UNION ALL SELECT 27 AS position, 'offensepassingDownssuccessRate' AS feature, avg(features[27]) AS mean, stddev_pop(features[27]) AS sd FROM train
    UNION ALL SELECT 28 AS position, 'offensepassingDownsexplosiveness' AS feature, avg(features[28]) AS mean, stddev_pop(features[28]) AS sd FROM train
    UNION ALL SELECT 29 AS position, 'offenserushingPlaysppa' AS feature, avg(features[29]) AS mean, stddev_pop(features[29]) AS sd FROM train
    UNION ALL SELECT 30 AS position, 'offenserushingPlayssuccessRate' AS feature, avg(features[30]) AS mean, stddev_pop(features[30]) AS sd FROM train
    UNION ALL SELECT 31 AS position, 'offenserushingPlaysexplosiveness' AS feature, avg(features[31]) AS mean, stddev_pop(features[31]) AS sd FROM train
    UNION ALL SELECT 32 AS position, 'defensepassingDownsrate' AS feature, avg(features[32]) AS mean, stddev_pop(features[32]) AS sd FROM train
    UNION ALL SELECT 33 AS position, 'defensepassingDownsppa' AS feature, avg(features[33]) AS mean, stddev_pop(features[33]) AS sd FROM train
    UNION ALL SELECT 34 AS position, 'defensepassingDownssuccessRate' AS feature, avg(features[34]) AS mean, stddev_pop(features[34]) AS sd FROM train
    UNION ALL SELECT 35 AS position, 'defensepassingDownsexplosiveness' AS feature, avg(features[35]) AS mean, stddev_pop(features[35]) AS sd FROM train
    UNION ALL SELECT 36 AS position, 'defenserushingPlaysrate' AS feature, avg(features[36]) AS mean, stddev_pop(features[36]) AS sd FROM train
    UNION ALL SELECT 37 AS position, 'defenserushingPlaysppa' AS feature, avg(features[37]) AS mean, stddev_pop(features[37]) AS sd FROM train
    UNION ALL SELECT 38 AS position, 'defenserushingPlaystotalPPA' AS feature, avg(features[38]) AS mean, stddev_pop(features[38]) AS sd FROM train
    UNION ALL SELECT 39 AS position, 'defenserushingPlayssuccessRate' AS feature, avg(features[39]) AS mean, stddev_pop(features[39]) AS sd FROM train
    UNION ALL SELECT 40 AS position, 'defenserushingPlaysexplosiveness' AS feature, avg(features[40]) AS mean, stddev_pop(features[40]) AS sd FROM train
    UNION ALL SELECT 41 AS position, 'defensepassingPlaysrate' AS feature, avg(features[41]) AS mean, stddev_pop(features[41]) AS sd FROM train
    UNION ALL SELECT 42 AS position, 'defensepassingPlaysppa' AS feature, avg(features[42]) AS mean, stddev_pop(features[42]) AS sd FROM train
    UNION ALL SELECT 43 AS position, 'defensepassingPlaystotalPPA' AS feature, avg(features[43]) AS mean, stddev_pop(features[43]) AS sd FROM train
    UNION ALL SELECT 44 AS position, 'defensepassingPlayssuccessRate' AS feature, avg(features[44]) AS mean, stddev_pop(features[44]) AS sd FROM train
)
SELECT position::INTEGER AS position, feature, mean, CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END AS scale
FROM moments
