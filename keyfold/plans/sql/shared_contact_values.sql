-- E-mail addresses and cell numbers held by at least two people.
WITH v AS (
  SELECT 'email' AS kind, home_email AS value, person_id FROM fold_profiles WHERE home_email IS NOT NULL
  UNION
  SELECT 'email', office_email, person_id FROM fold_profiles WHERE office_email IS NOT NULL
  UNION
  SELECT 'phone', cell_phone_number, person_id FROM fold_profiles WHERE cell_phone_number IS NOT NULL
)
SELECT kind, value, count(*) AS persons, list_sort(list(person_id)) AS person_ids
FROM v GROUP BY kind, value HAVING count(*) >= 2
