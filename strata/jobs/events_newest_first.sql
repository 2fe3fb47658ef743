-- Events numbered per user from newest to oldest.
SELECT event_id, user_id, ts, CAST(row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST,
       event_id ASC NULLS LAST, event_type ASC NULLS LAST, value ASC NULLS LAST, props ASC NULLS LAST) AS INTEGER) AS rn
FROM events
