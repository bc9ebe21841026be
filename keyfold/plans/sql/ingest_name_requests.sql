-- Valid name requests as name log records.
SELECT request_id, person_id, first_name, last_name, false AS is_delete FROM requests_judged WHERE kind = 'name' AND is_valid
