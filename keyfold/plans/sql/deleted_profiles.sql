-- People whose last join changelog row is a deletion.
SELECT person_id, seq AS deleted_seq, ts AS deleted_ts
FROM (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY seq DESC) AS rn FROM join_history) t
WHERE rn = 1 AND is_delete
