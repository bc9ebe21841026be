-- Fold strategy over all records.
SELECT person_id,
       arg_max_null(first_name, seq) FILTER (WHERE kind = 'name') AS first_name,
       arg_max_null(last_name, seq) FILTER (WHERE kind = 'name') AS last_name,
       arg_max_null(phone_number, seq) FILTER (WHERE kind = 'phone' AND type = 'CELL') AS cell_phone_number,
       arg_max_null(address, seq) FILTER (WHERE kind = 'email' AND type = 'HOME') AS home_email,
       arg_max_null(address, seq) FILTER (WHERE kind = 'email' AND type = 'OFFICE') AS office_email
FROM merged_log WHERE NOT is_delete GROUP BY person_id
