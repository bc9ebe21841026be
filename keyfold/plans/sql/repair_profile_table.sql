-- People whose folded and stored profiles differ, with the folded one.
SELECT person_id, CASE WHEN NOT stored THEN 'added' WHEN NOT live THEN 'deleted' ELSE 'changed' END AS change,
       first_name, last_name, cell_phone_number, home_email, office_email
FROM (
  SELECT coalesce(f.person_id, s.person_id) AS person_id, f.person_id IS NOT NULL AS live, s.person_id IS NOT NULL AS stored,
         f.first_name, f.last_name, f.cell_phone_number, f.home_email, f.office_email,
         f.first_name IS NOT DISTINCT FROM s.first_name AND f.last_name IS NOT DISTINCT FROM s.last_name
         AND f.cell_phone_number IS NOT DISTINCT FROM s.cell_phone_number AND f.home_email IS NOT DISTINCT FROM s.home_email
         AND f.office_email IS NOT DISTINCT FROM s.office_email AS same
  FROM fold_profiles f FULL JOIN stored_profiles s ON f.person_id = s.person_id
) b WHERE NOT (live AND stored AND same)
