-- Valid email requests as email log records.
SELECT request_id, person_id, type, address, false AS is_delete FROM requests_judged WHERE kind = 'email' AND is_valid
