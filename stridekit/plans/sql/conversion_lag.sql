SELECT id, user_id, touchpoint, platform, event_time,
       CASE WHEN conversion_time < DATE '2026-01-15' THEN conversion_time END AS conversion_time,
       CAST(date_diff('day', event_time, CASE WHEN conversion_time < DATE '2026-01-15' THEN conversion_time END) AS INTEGER) AS lag_days
FROM attribution_data
