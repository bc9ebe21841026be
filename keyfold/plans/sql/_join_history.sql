-- Join profile, or a deletion, after every record that reaches the joins.
SELECT seq, person_id, ts, NOT ex AS is_delete,
       CASE WHEN ex AND nm IS NOT NULL AND NOT nm.d THEN nm.f END AS first_name,
       CASE WHEN ex AND nm IS NOT NULL AND NOT nm.d THEN nm.l END AS last_name,
       CASE WHEN ex AND cell IS NOT NULL THEN cell.v END AS cell_phone_number,
       CASE WHEN ex AND home IS NOT NULL AND NOT home.d THEN home.v END AS home_email,
       CASE WHEN ex AND office IS NOT NULL AND NOT office.d THEN office.v END AS office_email
FROM (
  SELECT *, coalesce(lag(ex) OVER (PARTITION BY person_id ORDER BY seq), false) AS ex_before
  FROM (
    SELECT *, coalesce((nm IS NOT NULL AND NOT nm.d) OR (home IS NOT NULL AND NOT home.d)
                       OR (office IS NOT NULL AND NOT office.d) OR anyphone IS NOT NULL, false) AS ex
    FROM (
      SELECT seq, person_id, ts,
             last_value(CASE WHEN kind = 'name' THEN struct_pack(d := is_delete, f := first_name, l := last_name) END
                        IGNORE NULLS) OVER w AS nm,
             last_value(CASE WHEN kind = 'phone' AND type = 'CELL' THEN struct_pack(v := phone_number) END
                        IGNORE NULLS) OVER w AS cell,
             last_value(CASE WHEN kind = 'email' AND type = 'HOME' THEN struct_pack(d := is_delete, v := address) END
                        IGNORE NULLS) OVER w AS home,
             last_value(CASE WHEN kind = 'email' AND type = 'OFFICE' THEN struct_pack(d := is_delete, v := address) END
                        IGNORE NULLS) OVER w AS office,
             max(CASE WHEN kind = 'phone' THEN 1 END) OVER w AS anyphone
      FROM merged_log
      WHERE (kind <> 'email' OR type IN ('HOME', 'OFFICE')) AND NOT (kind = 'phone' AND is_delete)
      WINDOW w AS (PARTITION BY person_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    ) s
  ) e
) f
WHERE ex OR ex_before
