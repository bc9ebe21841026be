-- Join strategy: latest record per log key, full outer joins of the live tables.
SELECT person_id, n.first_name, n.last_name, p.cell_phone_number, h.home_email, o.office_email
FROM (SELECT person_id, address AS office_email FROM (
        SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY seq DESC) AS rn
        FROM merged_log WHERE kind = 'email' AND type = 'OFFICE') t WHERE rn = 1 AND NOT is_delete) o
FULL JOIN (SELECT person_id, address AS home_email FROM (
        SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY seq DESC) AS rn
        FROM merged_log WHERE kind = 'email' AND type = 'HOME') t WHERE rn = 1 AND NOT is_delete) h
  USING (person_id)
FULL JOIN (SELECT person_id, arg_max_null(phone_number, seq) FILTER (WHERE type = 'CELL') AS cell_phone_number
           FROM merged_log WHERE kind = 'phone' AND NOT is_delete GROUP BY person_id) p
  USING (person_id)
FULL JOIN (SELECT person_id, first_name, last_name FROM (
        SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY seq DESC) AS rn
        FROM merged_log WHERE kind = 'name') t WHERE rn = 1 AND NOT is_delete) n
  USING (person_id)
