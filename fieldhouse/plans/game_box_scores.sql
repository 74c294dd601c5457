-- Per game, team and opponent: the team's totals over current drives and those it allowed.
WITH latest AS (
    SELECT *, elapsed['minutes'] * 60 + elapsed['seconds'] AS seconds FROM drives
    QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY fetched_at DESC) = 1
), both_sides AS (
    SELECT *, offense AS team, defense AS opponent, TRUE AS attacks FROM latest
    UNION ALL
    SELECT *, defense AS team, offense AS opponent, FALSE AS attacks FROM latest
)
SELECT season, game_id, max(week) AS week, team, opponent,
    count(*) FILTER (WHERE attacks) AS drives,
    count(*) FILTER (WHERE attacks AND scoring) AS scoring_drives,
    (sum(plays) FILTER (WHERE attacks))::BIGINT AS plays,
    (sum(yards) FILTER (WHERE attacks))::BIGINT AS yards,
    (sum(seconds) FILTER (WHERE attacks))::BIGINT AS possession_seconds,
    count(*) FILTER (WHERE NOT attacks) AS opponent_drives,
    count(*) FILTER (WHERE NOT attacks AND scoring) AS opponent_scoring_drives,
    (sum(yards) FILTER (WHERE NOT attacks))::BIGINT AS opponent_yards
FROM both_sides
GROUP BY season, game_id, team, opponent
