-- Records whose ts is earlier than that of the previous record of their log key.
WITH p AS (
  SELECT *, lag(struct_pack(s := seq, t := ts)) OVER (PARTITION BY kind, person_id, type ORDER BY seq) AS prev
  FROM merged_log
)
SELECT kind, seq, person_id, type, ts, prev.s AS previous_seq, prev.t AS previous_ts,
       (epoch_us(prev.t) - epoch_us(ts)) / 1000000.0 AS lag_seconds
FROM p WHERE ts < prev.t
