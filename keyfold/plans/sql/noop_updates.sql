-- Records whose previous record in the same person and slot holds an equal value.
WITH s AS (
  SELECT *, CASE WHEN kind = 'email' AND type = 'HOME' THEN 'home_email'
                 WHEN kind = 'email' AND type = 'OFFICE' THEN 'office_email'
                 WHEN kind = 'phone' AND type = 'CELL' THEN 'cell_phone_number'
                 WHEN kind = 'name' THEN 'name' END AS slot
  FROM merged_log WHERE NOT is_delete
), p AS (
  SELECT *, lag(struct_pack(s := seq, a := address, p := phone_number, f := first_name, l := last_name))
              OVER (PARTITION BY person_id, slot ORDER BY seq) AS prev
  FROM s WHERE slot IS NOT NULL
)
SELECT kind, seq, person_id, slot, prev.s AS previous_seq
FROM p
WHERE prev IS NOT NULL AND address IS NOT DISTINCT FROM prev.a AND phone_number IS NOT DISTINCT FROM prev.p
  AND first_name IS NOT DISTINCT FROM prev.f AND last_name IS NOT DISTINCT FROM prev.l
