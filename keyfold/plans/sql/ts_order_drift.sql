-- Fold profiles that differ when the record with the greatest (ts, seq) wins.
WITH live AS (
  SELECT *, CASE WHEN kind = 'name' THEN 'name'
                 WHEN kind = 'phone' AND type = 'CELL' THEN 'cell'
                 WHEN kind = 'email' AND type = 'HOME' THEN 'home'
                 WHEN kind = 'email' AND type = 'OFFICE' THEN 'office' END AS slot
  FROM merged_log WHERE NOT is_delete
), by_ts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY person_id, slot ORDER BY ts DESC, seq DESC) AS rn
                 FROM live WHERE slot IS NOT NULL) t WHERE rn = 1
), b AS (
  SELECT p.person_id,
         max(first_name) FILTER (WHERE slot = 'name') AS first_name,
         max(last_name) FILTER (WHERE slot = 'name') AS last_name,
         max(phone_number) FILTER (WHERE slot = 'cell') AS cell_phone_number,
         max(address) FILTER (WHERE slot = 'home') AS home_email,
         max(address) FILTER (WHERE slot = 'office') AS office_email
  FROM (SELECT DISTINCT person_id FROM live) p LEFT JOIN by_ts USING (person_id)
  GROUP BY p.person_id
), d AS (
  SELECT a.person_id, list_filter([
           CASE WHEN a.first_name IS DISTINCT FROM b.first_name THEN 'first_name' END,
           CASE WHEN a.last_name IS DISTINCT FROM b.last_name THEN 'last_name' END,
           CASE WHEN a.cell_phone_number IS DISTINCT FROM b.cell_phone_number THEN 'cell_phone_number' END,
           CASE WHEN a.home_email IS DISTINCT FROM b.home_email THEN 'home_email' END,
           CASE WHEN a.office_email IS DISTINCT FROM b.office_email THEN 'office_email' END
         ], lambda x: x IS NOT NULL) AS diff_fields
  FROM fold_profiles a JOIN b ON a.person_id = b.person_id
)
SELECT person_id, diff_fields FROM d WHERE len(diff_fields) > 0
