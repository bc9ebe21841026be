-- One row per distinct record of the three logs.
SELECT kind, seq, person_id, type, address, phone_number, first_name, last_name, is_delete, ts FROM merged_log
