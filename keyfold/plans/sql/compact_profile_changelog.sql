-- Last join changelog row per person; deletions kept only within seven days before 2025-07-01.
SELECT seq, person_id, ts, is_delete, first_name, last_name, cell_phone_number, home_email, office_email
FROM (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY seq DESC) AS rn FROM join_history) t
WHERE rn = 1 AND (NOT is_delete OR ts >= TIMESTAMPTZ '2025-06-24 00:00:00+00')
