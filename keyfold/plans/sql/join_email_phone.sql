-- Email aggregate and phone aggregate, each side a nested record, null when absent.
WITH e AS (
  SELECT person_id,
         max(address) FILTER (WHERE type = 'HOME') AS home_email,
         max(address) FILTER (WHERE type = 'OFFICE') AS office_email
  FROM (SELECT *, row_number() OVER (PARTITION BY person_id, type ORDER BY seq DESC) AS rn
        FROM email_log WHERE type IN ('HOME', 'OFFICE')) t
  WHERE rn = 1 AND NOT is_delete
  GROUP BY person_id
), p AS (
  SELECT person_id,
         arg_max_null(phone_number, seq) FILTER (WHERE type = 'CELL') AS cell_number,
         arg_max_null(phone_number, seq) FILTER (WHERE type = 'LANDLINE') AS landline_number
  FROM phone_log WHERE NOT is_delete GROUP BY person_id
)
SELECT coalesce(e.person_id, p.person_id) AS person_id,
       CASE WHEN e.person_id IS NOT NULL
            THEN struct_pack(home_email := e.home_email, office_email := e.office_email) END AS email,
       CASE WHEN p.person_id IS NOT NULL
            THEN struct_pack(cell_number := p.cell_number, landline_number := p.landline_number) END AS phone
FROM e FULL JOIN p ON e.person_id = p.person_id
