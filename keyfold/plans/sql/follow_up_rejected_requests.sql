-- Rejected requests with the stored profile of whoever they name.
SELECT r.kind, r.request_id, r.received_at, r.reasons, r.person_id, s.person_id IS NOT NULL AS has_profile,
       s.first_name, s.last_name, s.cell_phone_number, s.home_email, s.office_email
FROM requests_judged r LEFT JOIN stored_profiles s ON s.person_id = r.person_id WHERE NOT r.is_valid
