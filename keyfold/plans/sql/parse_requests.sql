-- Request bodies parsed into typed columns, malformed bodies flagged.
SELECT kind, request_id, bad AS is_malformed, person_id, type, address, phone_number, first_name, last_name
FROM requests_parsed
