-- Per game: drives, teams, numbering gaps and seasons over current drives.
WITH latest AS (
    SELECT * FROM drives
    QUALIFY row_number() OVER (PARTITION BY drive_id ORDER BY fetched_at DESC) = 1
),
teams AS (
    SELECT game_id, count(DISTINCT team) AS teams
    FROM (SELECT game_id, offense AS team FROM latest UNION ALL SELECT game_id, defense FROM latest)
    GROUP BY game_id
),
per_game AS (
    SELECT game_id, count(*) AS drives, max(drive_number) AS max_number,
        max(drive_number) - count(DISTINCT drive_number) AS gaps,
        count(DISTINCT season) AS seasons
    FROM latest GROUP BY game_id
)
SELECT p.game_id, p.drives, t.teams, p.max_number, p.gaps, p.seasons,
    coalesce(t.teams = 2 AND p.gaps = 0 AND p.seasons = 1, false) AS ok
FROM per_game p JOIN teams t USING (game_id)
