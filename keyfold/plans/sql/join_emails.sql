-- Live HOME and OFFICE keys per person, side by side.
SELECT person_id,
       max(address) FILTER (WHERE type = 'HOME') AS home_email,
       max(address) FILTER (WHERE type = 'OFFICE') AS office_email
FROM (SELECT *, row_number() OVER (PARTITION BY person_id, type ORDER BY seq DESC) AS rn
      FROM email_log WHERE type IN ('HOME', 'OFFICE')) t
WHERE rn = 1 AND NOT is_delete
GROUP BY person_id
