-- Records equal in flag, payload and time to the previous record of their log key.
WITH p AS (
  SELECT *, lag(struct_pack(s := seq, d := is_delete, a := address, p := phone_number, f := first_name,
                            l := last_name, t := ts))
              OVER (PARTITION BY kind, person_id, type ORDER BY seq) AS prev
  FROM merged_log
)
SELECT kind, seq, person_id, type, prev.s AS previous_seq
FROM p
WHERE prev IS NOT NULL AND is_delete = prev.d AND address IS NOT DISTINCT FROM prev.a
  AND phone_number IS NOT DISTINCT FROM prev.p AND first_name IS NOT DISTINCT FROM prev.f
  AND last_name IS NOT DISTINCT FROM prev.l AND ts IS NOT DISTINCT FROM prev.t
