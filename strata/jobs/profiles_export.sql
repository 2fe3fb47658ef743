-- The profile export as stored.
SELECT * FROM profiles
