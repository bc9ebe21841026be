-- People whose fold and join profiles differ.
SELECT coalesce(f.person_id, j.person_id) AS person_id,
       f.person_id IS NOT NULL AS in_fold, j.person_id IS NOT NULL AS in_join,
       CASE WHEN f.person_id IS NULL OR j.person_id IS NULL THEN []::VARCHAR[] ELSE list_filter([
         CASE WHEN f.first_name IS DISTINCT FROM j.first_name THEN 'first_name' END,
         CASE WHEN f.last_name IS DISTINCT FROM j.last_name THEN 'last_name' END,
         CASE WHEN f.cell_phone_number IS DISTINCT FROM j.cell_phone_number THEN 'cell_phone_number' END,
         CASE WHEN f.home_email IS DISTINCT FROM j.home_email THEN 'home_email' END,
         CASE WHEN f.office_email IS DISTINCT FROM j.office_email THEN 'office_email' END
       ], lambda x: x IS NOT NULL) END AS diff_fields
FROM fold_profiles f FULL JOIN join_profiles j ON f.person_id = j.person_id
WHERE f.person_id IS NULL OR j.person_id IS NULL
   OR f.first_name IS DISTINCT FROM j.first_name OR f.last_name IS DISTINCT FROM j.last_name
   OR f.cell_phone_number IS DISTINCT FROM j.cell_phone_number
   OR f.home_email IS DISTINCT FROM j.home_email OR f.office_email IS DISTINCT FROM j.office_email
