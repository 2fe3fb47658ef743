-- Bronze profiles: every exported record without its link, with the fixed load time.
SELECT * FROM bronze_profiles
