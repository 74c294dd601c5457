-- Pearson correlation of each feature with the win ratio over the history.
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
hist AS (SELECT * FROM rows WHERE year < 2025),
c AS (
    SELECT 'CompositeTalent' AS feature, count(*) AS rows, corr(features[1], WinRatio) AS c, var_pop(features[1]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'RecruitingPoints' AS feature, count(*) AS rows, corr(features[2], WinRatio) AS c, var_pop(features[2]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'firstDownsPerGame' AS feature, count(*) AS rows, corr(features[3], WinRatio) AS c, var_pop(features[3]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'fourthDownRate' AS feature, count(*) AS rows, corr(features[4], WinRatio) AS c, var_pop(features[4]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'interceptionYardsPerGame' AS feature, count(*) AS rows, corr(features[5], WinRatio) AS c, var_pop(features[5]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'kickReturnYardsPerGame' AS feature, count(*) AS rows, corr(features[6], WinRatio) AS c, var_pop(features[6]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'passingYardsPerGame' AS feature, count(*) AS rows, corr(features[7], WinRatio) AS c, var_pop(features[7]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'rushingYardsPerGame' AS feature, count(*) AS rows, corr(features[8], WinRatio) AS c, var_pop(features[8]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'rushingYardsAvg' AS feature, count(*) AS rows, corr(features[9], WinRatio) AS c, var_pop(features[9]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'passingYardsAvg' AS feature, count(*) AS rows, corr(features[10], WinRatio) AS c, var_pop(features[10]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'passRate' AS feature, count(*) AS rows, corr(features[11], WinRatio) AS c, var_pop(features[11]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'sacksperGame' AS feature, count(*) AS rows, corr(features[12], WinRatio) AS c, var_pop(features[12]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'tacklesperGame' AS feature, count(*) AS rows, corr(features[13], WinRatio) AS c, var_pop(features[13]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'YardsPerGame' AS feature, count(*) AS rows, corr(features[14], WinRatio) AS c, var_pop(features[14]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'offenseppa' AS feature, count(*) AS rows, corr(features[15], WinRatio) AS c, var_pop(features[15]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'offensesuccessRate' AS feature, count(*) AS rows, corr(features[16], WinRatio) AS c, var_pop(features[16]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'offenseexplosiveness' AS feature, count(*) AS rows, corr(features[17], WinRatio) AS c, var_pop(features[17]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'offensepointsPerOpportunity' AS feature, count(*) AS rows, corr(features[18], WinRatio) AS c, var_pop(features[18]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'defenseppa' AS feature, count(*) AS rows, corr(features[19], WinRatio) AS c, var_pop(features[19]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'defensesuccessRate' AS feature, count(*) AS rows, corr(features[20], WinRatio) AS c, var_pop(features[20]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'defenseexplosiveness' AS feature, count(*) AS rows, corr(features[21], WinRatio) AS c, var_pop(features[21]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'defensepointsPerOpportunity' AS feature, count(*) AS rows, corr(features[22], WinRatio) AS c, var_pop(features[22]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'offensesecondLevelYards' AS feature, count(*) AS rows, corr(features[23], WinRatio) AS c, var_pop(features[23]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'offenseopenFieldYards' AS feature, count(*) AS rows, corr(features[24], WinRatio) AS c, var_pop(features[24]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'offensestandardDownssuccessRate' AS feature, count(*) AS rows, corr(features[25], WinRatio) AS c, var_pop(features[25]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'offensepassingDownsppa' AS feature, count(*) AS rows, corr(features[26], WinRatio) AS c, var_pop(features[26]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'offensepassingDownssuccessRate' AS feature, count(*) AS rows, corr(features[27], WinRatio) AS c, var_pop(features[27]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'offensepassingDownsexplosiveness' AS feature, count(*) AS rows, corr(features[28], WinRatio) AS c, var_pop(features[28]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'offenserushingPlaysppa' AS feature, count(*) AS rows, corr(features[29], WinRatio) AS c, var_pop(features[29]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'offenserushingPlayssuccessRate' AS feature, count(*) AS rows, corr(features[30], WinRatio) AS c, var_pop(features[30]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'offenserushingPlaysexplosiveness' AS feature, count(*) AS rows, corr(features[31], WinRatio) AS c, var_pop(features[31]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'defensepassingDownsrate' AS feature, count(*) AS rows, corr(features[32], WinRatio) AS c, var_pop(features[32]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'defensepassingDownsppa' AS feature, count(*) AS rows, corr(features[33], WinRatio) AS c, var_pop(features[33]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'defensepassingDownssuccessRate' AS feature, count(*) AS rows, corr(features[34], WinRatio) AS c, var_pop(features[34]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'defensepassingDownsexplosiveness' AS feature, count(*) AS rows, corr(features[35], WinRatio) AS c, var_pop(features[35]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'defenserushingPlaysrate' AS feature, count(*) AS rows, corr(features[36], WinRatio) AS c, var_pop(features[36]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'defenserushingPlaysppa' AS feature, count(*) AS rows, corr(features[37], WinRatio) AS c, var_pop(features[37]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'defenserushingPlaystotalPPA' AS feature, count(*) AS rows, corr(features[38], WinRatio) AS c, var_pop(features[38]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'defenserushingPlayssuccessRate' AS feature, count(*) AS rows, corr(features[39], WinRatio) AS c, var_pop(features[39]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'defenserushingPlaysexplosiveness' AS feature, count(*) AS rows, corr(features[40], WinRatio) AS c, var_pop(features[40]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'defensepassingPlaysrate' AS feature, count(*) AS rows, corr(features[41], WinRatio) AS c, var_pop(features[41]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'defensepassingPlaysppa' AS feature, count(*) AS rows, corr(features[42], WinRatio) AS c, var_pop(features[42]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'defensepassingPlaystotalPPA' AS feature, count(*) AS rows, corr(features[43], WinRatio) AS c, var_pop(features[43]) AS vx, var_pop(WinRatio) AS vy FROM hist
    UNION ALL SELECT 'defensepassingPlayssuccessRate' AS feature, count(*) AS rows, corr(features[44], WinRatio) AS c, var_pop(features[44]) AS vx, var_pop(WinRatio) AS vy FROM hist
)
SELECT feature, rows, CASE WHEN rows >= 2 AND vx > 0 AND vy > 0 THEN c END AS corr FROM c
