-- Last record per log key; tombstones kept only within seven days before 2025-07-01.
SELECT kind, seq, person_id, type, address, phone_number, first_name, last_name, is_delete, ts
FROM (SELECT *, row_number() OVER (PARTITION BY kind, person_id, type ORDER BY seq DESC) AS rn
      FROM merged_log) t
WHERE rn = 1 AND (NOT is_delete OR ts >= TIMESTAMPTZ '2025-06-24 00:00:00+00')
