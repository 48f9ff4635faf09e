WITH conv AS (SELECT DISTINCT user_id, platform, conversion_time FROM attribution_data WHERE conversion_time IS NOT NULL),
tch AS (SELECT id, user_id, trim(touchpoint) AS channel, event_time FROM attribution_data
        WHERE touchpoint IS NOT NULL AND event_time IS NOT NULL),
pairs AS (SELECT c.user_id, c.platform, c.conversion_time, t.id, t.channel, t.event_time,
                 date_diff('day', t.event_time, c.conversion_time) AS d
          FROM conv c JOIN tch t ON t.user_id = c.user_id
           AND date_diff('day', t.event_time, c.conversion_time) BETWEEN 0 AND 30),
lc AS (SELECT channel, CAST(count(*) AS DOUBLE) AS credit FROM (
         SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY user_id, platform, conversion_time
                                                        ORDER BY event_time DESC, id DESC) = 1) GROUP BY 1),
lcs AS (SELECT channel, credit, credit / sum(credit) OVER () AS credit_share FROM lc),
td AS (SELECT channel, sum(w / sw) AS credit FROM (
         SELECT channel, 0.5 ^ (d / 7.0) AS w,
                sum(0.5 ^ (d / 7.0)) OVER (PARTITION BY user_id, platform, conversion_time) AS sw FROM pairs) GROUP BY 1),
tds AS (SELECT channel, credit, credit / sum(credit) OVER () AS credit_share FROM td)
SELECT coalesce(l.channel, t.channel) AS channel, coalesce(l.credit, 0) AS last_click_credit,
       coalesce(l.credit_share, 0) AS last_click_share, coalesce(t.credit, 0) AS time_decay_credit,
       coalesce(t.credit_share, 0) AS time_decay_share,
       coalesce(t.credit_share, 0) - coalesce(l.credit_share, 0) AS share_diff
FROM lcs l FULL JOIN tds t ON l.channel = t.channel
