-- HOME, OFFICE and name records re-keyed by person; phone records carry the phone aggregate.
SELECT CASE WHEN kind = 'name' THEN 'name' WHEN type = 'HOME' THEN 'home_email' ELSE 'office_email' END AS target,
       seq, person_id, is_delete,
       CASE WHEN NOT is_delete THEN address END AS address,
       CASE WHEN NOT is_delete THEN first_name END AS first_name,
       CASE WHEN NOT is_delete THEN last_name END AS last_name,
       CAST(NULL AS VARCHAR) AS cell_number, CAST(NULL AS VARCHAR) AS landline_number
FROM merged_log WHERE (kind = 'email' AND type IN ('HOME', 'OFFICE')) OR kind = 'name'
UNION ALL
SELECT 'phone', seq, person_id, is_delete, NULL, NULL, NULL, cell.v, land.v
FROM (
  SELECT seq, person_id, is_delete,
         last_value(CASE WHEN type = 'CELL' THEN struct_pack(v := phone_number) END IGNORE NULLS) OVER w AS cell,
         last_value(CASE WHEN type = 'LANDLINE' THEN struct_pack(v := phone_number) END IGNORE NULLS) OVER w AS land
  FROM merged_log WHERE kind = 'phone' AND NOT is_delete
  WINDOW w AS (PARTITION BY person_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
) p
