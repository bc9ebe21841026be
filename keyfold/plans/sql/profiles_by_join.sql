-- Join strategy: latest record per log key, full outer joins of the live tables.
SELECT * FROM join_profiles
