-- Every delivered drive with its clocks split into minutes and seconds.
SELECT drive_id, season AS year, week, game_id, drive_number, offense, offense_conference,
    defense, defense_conference, start_period, start_yardline, plays, yards, drive_result,
    scoring, fetched_at,
    CASE WHEN (map_contains(start_time, 'minutes') AND map_contains(start_time, 'seconds')) THEN start_time['minutes'] END AS start_time_minutes, CASE WHEN (map_contains(start_time, 'minutes') AND map_contains(start_time, 'seconds')) THEN start_time['seconds'] END AS start_time_seconds,
    CASE WHEN (map_contains(end_time, 'minutes') AND map_contains(end_time, 'seconds')) THEN end_time['minutes'] END AS end_time_minutes, CASE WHEN (map_contains(end_time, 'minutes') AND map_contains(end_time, 'seconds')) THEN end_time['seconds'] END AS end_time_seconds,
    CASE WHEN (map_contains(elapsed, 'minutes') AND map_contains(elapsed, 'seconds')) THEN elapsed['minutes'] END AS elapsed_minutes, CASE WHEN (map_contains(elapsed, 'minutes') AND map_contains(elapsed, 'seconds')) THEN elapsed['seconds'] END AS elapsed_seconds
FROM drives
WHERE season BETWEEN 2007 AND 2026
