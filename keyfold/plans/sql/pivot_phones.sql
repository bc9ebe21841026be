-- Latest non-tombstone cell and landline number per person.
SELECT person_id,
       arg_max_null(phone_number, seq) FILTER (WHERE type = 'CELL') AS cell_number,
       arg_max_null(phone_number, seq) FILTER (WHERE type = 'LANDLINE') AS landline_number
FROM phone_log WHERE NOT is_delete GROUP BY person_id
