-- The newest event per user with the deterministic tie-break.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, event_id ASC NULLS LAST,
        event_type ASC NULLS LAST, value ASC NULLS LAST, props ASC NULLS LAST) AS rn
    FROM events) WHERE rn = 1
