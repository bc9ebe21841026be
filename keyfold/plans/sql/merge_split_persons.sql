-- Fold profiles over records re-keyed by the trimmed, lower-cased id.
WITH k AS (SELECT *, lower(regexp_replace(person_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS normal_id FROM merged_log),
ids AS (SELECT normal_id, count(DISTINCT person_id) AS merged_ids FROM k GROUP BY normal_id)
SELECT normal_id AS person_id, merged_ids,
       arg_max_null(first_name, seq) FILTER (WHERE kind = 'name') AS first_name,
       arg_max_null(last_name, seq) FILTER (WHERE kind = 'name') AS last_name,
       arg_max_null(phone_number, seq) FILTER (WHERE kind = 'phone' AND type = 'CELL') AS cell_phone_number,
       arg_max_null(address, seq) FILTER (WHERE kind = 'email' AND type = 'HOME') AS home_email,
       arg_max_null(address, seq) FILTER (WHERE kind = 'email' AND type = 'OFFICE') AS office_email
FROM k JOIN ids USING (normal_id) WHERE NOT is_delete GROUP BY normal_id, merged_ids
