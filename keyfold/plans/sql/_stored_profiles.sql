-- The stored profile table as it stands: each person's row from the last batch, without deletions.
SELECT person_id, first_name, last_name, cell_phone_number, home_email, office_email
FROM (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY batch_id DESC) AS place FROM profile_batches) b
WHERE place = 1 AND NOT is_delete
