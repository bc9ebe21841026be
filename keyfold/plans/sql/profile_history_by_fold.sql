-- Fold profile after every distinct non-tombstone record.
SELECT seq, person_id, ts,
       nm.f AS first_name, nm.l AS last_name, cell.v AS cell_phone_number,
       home.v AS home_email, office.v AS office_email
FROM (
  SELECT seq, person_id, ts,
         last_value(CASE WHEN kind = 'name' THEN struct_pack(f := first_name, l := last_name) END
                    IGNORE NULLS) OVER w AS nm,
         last_value(CASE WHEN kind = 'phone' AND type = 'CELL' THEN struct_pack(v := phone_number) END
                    IGNORE NULLS) OVER w AS cell,
         last_value(CASE WHEN kind = 'email' AND type = 'HOME' THEN struct_pack(v := address) END
                    IGNORE NULLS) OVER w AS home,
         last_value(CASE WHEN kind = 'email' AND type = 'OFFICE' THEN struct_pack(v := address) END
                    IGNORE NULLS) OVER w AS office
  FROM merged_log WHERE NOT is_delete
  WINDOW w AS (PARTITION BY person_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
) s
