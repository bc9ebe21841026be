-- The three logs as one mixed log, one row per record (copies share seq).
SELECT DISTINCT * FROM (
  SELECT 'email' AS kind, seq, person_id, type, address, CAST(NULL AS VARCHAR) AS phone_number,
         CAST(NULL AS VARCHAR) AS first_name, CAST(NULL AS VARCHAR) AS last_name, is_delete, ts
  FROM email_log
  UNION ALL
  SELECT 'phone', seq, person_id, type, NULL, phone_number, NULL, NULL, is_delete, ts FROM phone_log
  UNION ALL
  SELECT 'name', seq, person_id, NULL, NULL, NULL, first_name, last_name, is_delete, ts FROM name_log
) m
