-- Records with odd keys, unknown types, or null or blank payloads.
WITH r AS (
  SELECT kind, seq, person_id, list_sort(list_filter([
    CASE WHEN person_id IS NULL OR NOT regexp_matches(person_id, '[^\x00-\x20]') THEN 'blank_person_id' END,
    CASE WHEN regexp_matches(person_id, '[^\x00-\x20]')
          AND regexp_matches(person_id, '^[\x00-\x20]|[\x00-\x20]$') THEN 'untrimmed_person_id' END,
    CASE WHEN (kind = 'email' AND coalesce(type IN ('ALTERNATE', 'HOME', 'OFFICE'), false) = false)
           OR (kind = 'phone' AND coalesce(type IN ('CELL', 'LANDLINE'), false) = false) THEN 'unknown_type' END,
    CASE WHEN NOT is_delete AND ((kind = 'email' AND address IS NULL) OR (kind = 'phone' AND phone_number IS NULL)
           OR (kind = 'name' AND (first_name IS NULL OR last_name IS NULL))) THEN 'null_payload' END,
    CASE WHEN NOT is_delete AND (
           (kind = 'email' AND NOT regexp_matches(address, '[^\x00-\x20]'))
        OR (kind = 'phone' AND NOT regexp_matches(phone_number, '[^\x00-\x20]'))
        OR (kind = 'name' AND (NOT regexp_matches(first_name, '[^\x00-\x20]')
                               OR NOT regexp_matches(last_name, '[^\x00-\x20]')))) THEN 'blank_payload' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM merged_log
)
SELECT * FROM r WHERE len(reasons) > 0
