-- Valid requests of all three kinds as log records, tagged by kind.
SELECT kind, request_id, person_id,
       CASE WHEN kind <> 'name' THEN type END AS type,
       CASE WHEN kind = 'email' THEN address END AS address,
       CASE WHEN kind = 'phone' THEN phone_number END AS phone_number,
       CASE WHEN kind = 'name' THEN first_name END AS first_name,
       CASE WHEN kind = 'name' THEN last_name END AS last_name
FROM requests_judged WHERE is_valid
