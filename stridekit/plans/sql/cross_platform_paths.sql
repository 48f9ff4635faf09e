SELECT trim(touchpoint) AS touchpoint, trim(platform) AS platform, count(*) AS touches,
       count(conversion_time) AS conversions, count(conversion_time) / count(*) AS conversion_rate,
       avg(date_diff('day', event_time, conversion_time)) AS avg_lag_days
FROM attribution_data WHERE touchpoint IS NOT NULL AND platform IS NOT NULL GROUP BY 1, 2
