SELECT user_id, registration_date,
       CAST(date_diff('day', registration_date, DATE '2026-01-15') AS INTEGER) AS tenure_days
FROM shop_users WHERE date_diff('day', registration_date, DATE '2026-01-15') >= 180
