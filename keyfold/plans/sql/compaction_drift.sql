-- Fold profiles rebuilt from the compacted logs, compared with the full fold.
WITH kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY kind, person_id, type ORDER BY seq DESC) AS rn
                 FROM merged_log) t
  WHERE rn = 1 AND (NOT is_delete OR ts >= TIMESTAMPTZ '2025-06-24 00:00:00+00')
), c AS (
  SELECT person_id,
         arg_max_null(first_name, seq) FILTER (WHERE kind = 'name') AS first_name,
         arg_max_null(last_name, seq) FILTER (WHERE kind = 'name') AS last_name,
         arg_max_null(phone_number, seq) FILTER (WHERE kind = 'phone' AND type = 'CELL') AS cell_phone_number,
         arg_max_null(address, seq) FILTER (WHERE kind = 'email' AND type = 'HOME') AS home_email,
         arg_max_null(address, seq) FILTER (WHERE kind = 'email' AND type = 'OFFICE') AS office_email
  FROM kept WHERE NOT is_delete GROUP BY person_id
)
SELECT coalesce(f.person_id, c.person_id) AS person_id,
       f.person_id IS NOT NULL AS in_full, c.person_id IS NOT NULL AS in_compacted,
       CASE WHEN f.person_id IS NULL OR c.person_id IS NULL THEN []::VARCHAR[] ELSE list_filter([
         CASE WHEN f.first_name IS DISTINCT FROM c.first_name THEN 'first_name' END,
         CASE WHEN f.last_name IS DISTINCT FROM c.last_name THEN 'last_name' END,
         CASE WHEN f.cell_phone_number IS DISTINCT FROM c.cell_phone_number THEN 'cell_phone_number' END,
         CASE WHEN f.home_email IS DISTINCT FROM c.home_email THEN 'home_email' END,
         CASE WHEN f.office_email IS DISTINCT FROM c.office_email THEN 'office_email' END
       ], lambda x: x IS NOT NULL) END AS diff_fields
FROM fold_profiles f FULL JOIN c ON f.person_id = c.person_id
WHERE f.person_id IS NULL OR c.person_id IS NULL
   OR f.first_name IS DISTINCT FROM c.first_name OR f.last_name IS DISTINCT FROM c.last_name
   OR f.cell_phone_number IS DISTINCT FROM c.cell_phone_number
   OR f.home_email IS DISTINCT FROM c.home_email OR f.office_email IS DISTINCT FROM c.office_email
