-- Runs of equal values per person and slot, as intervals over seq.
WITH s AS (
  SELECT person_id, seq,
         CASE WHEN kind = 'email' AND type = 'HOME' THEN 'home_email'
              WHEN kind = 'email' AND type = 'OFFICE' THEN 'office_email'
              WHEN kind = 'phone' AND type = 'CELL' THEN 'cell_phone_number' END AS slot,
         CASE WHEN kind = 'email' THEN address ELSE phone_number END AS value
  FROM merged_log WHERE NOT is_delete AND kind IN ('email', 'phone')
), p AS (
  SELECT *, lag(struct_pack(v := value)) OVER (PARTITION BY person_id, slot ORDER BY seq) AS prev
  FROM s WHERE slot IS NOT NULL
), st AS (SELECT * FROM p WHERE prev IS NULL OR value IS DISTINCT FROM prev.v)
SELECT person_id, slot, value, seq AS valid_from_seq,
       lead(seq) OVER (PARTITION BY person_id, slot ORDER BY seq) AS valid_to_seq
FROM st
