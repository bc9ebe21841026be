-- Requests repeating the body of the previous request of the same kind within 60 seconds.
WITH r AS (
  SELECT 'email' AS kind, * FROM email_requests
  UNION ALL SELECT 'phone', * FROM phone_requests
  UNION ALL SELECT 'name', * FROM name_requests
), p AS (
  SELECT *, lag(struct_pack(id := request_id, at := received_at))
              OVER (PARTITION BY kind, body ORDER BY received_at, request_id) AS prev
  FROM r WHERE body IS NOT NULL
)
SELECT kind, request_id, prev.id AS original_request_id,
       (epoch_us(received_at) - epoch_us(prev.at)) / 1000000.0 AS seconds_after
FROM p WHERE prev IS NOT NULL AND epoch_us(received_at) - epoch_us(prev.at) <= 60000000
