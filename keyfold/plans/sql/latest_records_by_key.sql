-- Latest record per log key; a tombstone deletes the key.
SELECT kind, person_id, type, seq, address, phone_number, first_name, last_name, ts
FROM (SELECT *, row_number() OVER (PARTITION BY kind, person_id, type ORDER BY seq DESC) AS rn
      FROM merged_log) t
WHERE rn = 1 AND NOT is_delete
