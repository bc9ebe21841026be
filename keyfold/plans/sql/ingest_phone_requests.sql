-- Valid phone requests as phone log records.
SELECT request_id, person_id, type, phone_number, false AS is_delete FROM requests_judged WHERE kind = 'phone' AND is_valid
