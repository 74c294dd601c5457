-- Drive deliveries landed on or after 1 January two years after their season.
SELECT drive_id, season, fetched_at,
    floor((epoch_us(fetched_at) - epoch_us(make_timestamptz(season + 1, 1, 1, 0, 0, 0, 'UTC'))) / 86400000000)::BIGINT AS days_late
FROM drives
WHERE fetched_at >= make_timestamptz(season + 2, 1, 1, 0, 0, 0, 'UTC')
