-- Fold profiles over the logs, continued by the valid requests in arrival order.
WITH continued AS (
  SELECT kind, seq, person_id, type, address, phone_number, first_name, last_name FROM merged_log WHERE NOT is_delete
  UNION ALL
  SELECT kind, (SELECT max(seq) FROM merged_log) + row_number() OVER (ORDER BY received_at, request_id),
         person_id, type, address, phone_number, first_name, last_name
  FROM requests_judged WHERE is_valid
)
SELECT person_id,
       arg_max_null(first_name, seq) FILTER (WHERE kind = 'name') AS first_name,
       arg_max_null(last_name, seq) FILTER (WHERE kind = 'name') AS last_name,
       arg_max_null(phone_number, seq) FILTER (WHERE kind = 'phone' AND type = 'CELL') AS cell_phone_number,
       arg_max_null(address, seq) FILTER (WHERE kind = 'email' AND type = 'HOME') AS home_email,
       arg_max_null(address, seq) FILTER (WHERE kind = 'email' AND type = 'OFFICE') AS office_email
FROM continued GROUP BY person_id
