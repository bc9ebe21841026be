-- Tombstones on a log key with no earlier record, or whose previous record is a tombstone.
WITH p AS (
  SELECT *, lag(struct_pack(d := is_delete)) OVER (PARTITION BY kind, person_id, type ORDER BY seq) AS prev
  FROM merged_log
)
SELECT kind, seq, person_id, type FROM p WHERE is_delete AND (prev IS NULL OR prev.d)
