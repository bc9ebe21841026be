-- Fold profiles counted by which fields are filled.
SELECT first_name IS NOT NULL AS has_first_name, last_name IS NOT NULL AS has_last_name,
       cell_phone_number IS NOT NULL AS has_cell_phone_number, home_email IS NOT NULL AS has_home_email,
       office_email IS NOT NULL AS has_office_email, count(*) AS persons
FROM fold_profiles GROUP BY ALL
