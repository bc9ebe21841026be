-- Fold profiles created or changed between positions 3e15 and 6e15.
WITH snap AS (
  SELECT c.cut, person_id,
         arg_max_null(first_name, seq) FILTER (WHERE kind = 'name') AS first_name,
         arg_max_null(last_name, seq) FILTER (WHERE kind = 'name') AS last_name,
         arg_max_null(phone_number, seq) FILTER (WHERE kind = 'phone' AND type = 'CELL') AS cell_phone_number,
         arg_max_null(address, seq) FILTER (WHERE kind = 'email' AND type = 'HOME') AS home_email,
         arg_max_null(address, seq) FILTER (WHERE kind = 'email' AND type = 'OFFICE') AS office_email
  FROM merged_log
  JOIN (VALUES (3000000000000000), (6000000000000000)) c(cut) ON seq <= c.cut
  WHERE NOT is_delete
  GROUP BY c.cut, person_id
), a AS (SELECT * FROM snap WHERE cut = 3000000000000000),
b AS (SELECT * FROM snap WHERE cut = 6000000000000000),
d AS (
  SELECT b.*, a.person_id IS NULL AS is_new,
         list_filter([
           CASE WHEN (a.person_id IS NULL AND b.first_name IS NOT NULL)
                  OR (a.person_id IS NOT NULL AND a.first_name IS DISTINCT FROM b.first_name) THEN 'first_name' END,
           CASE WHEN (a.person_id IS NULL AND b.last_name IS NOT NULL)
                  OR (a.person_id IS NOT NULL AND a.last_name IS DISTINCT FROM b.last_name) THEN 'last_name' END,
           CASE WHEN (a.person_id IS NULL AND b.cell_phone_number IS NOT NULL)
                  OR (a.person_id IS NOT NULL AND a.cell_phone_number IS DISTINCT FROM b.cell_phone_number) THEN 'cell_phone_number' END,
           CASE WHEN (a.person_id IS NULL AND b.home_email IS NOT NULL)
                  OR (a.person_id IS NOT NULL AND a.home_email IS DISTINCT FROM b.home_email) THEN 'home_email' END,
           CASE WHEN (a.person_id IS NULL AND b.office_email IS NOT NULL)
                  OR (a.person_id IS NOT NULL AND a.office_email IS DISTINCT FROM b.office_email) THEN 'office_email' END
         ], lambda x: x IS NOT NULL) AS changed_fields
  FROM b LEFT JOIN a ON a.person_id = b.person_id
)
SELECT person_id, CASE WHEN is_new THEN 'added' ELSE 'changed' END AS change, changed_fields,
       first_name, last_name, cell_phone_number, home_email, office_email
FROM d WHERE is_new OR len(changed_fields) > 0
