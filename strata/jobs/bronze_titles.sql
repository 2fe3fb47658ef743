-- Bronze titles: every exported record with uid renamed and the fixed load time.
SELECT * FROM bronze_animes
