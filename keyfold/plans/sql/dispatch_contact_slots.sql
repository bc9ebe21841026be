-- The profile slot each record overwrites.
SELECT kind, seq, person_id, is_delete,
       CASE WHEN kind = 'email' AND type = 'HOME' THEN 'home_email'
            WHEN kind = 'email' AND type = 'OFFICE' THEN 'office_email'
            WHEN kind = 'phone' AND type = 'CELL' THEN 'cell_phone_number'
            WHEN kind = 'name' THEN 'name' END AS slot
FROM merged_log
