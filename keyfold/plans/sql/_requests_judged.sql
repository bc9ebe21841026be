-- Every reason each request is rejected, per endpoint rules.
SELECT *, len(reasons) = 0 AS is_valid FROM (
  SELECT *, CASE WHEN bad THEN ['malformed_json'] ELSE list_sort(list_filter([
      CASE WHEN NOT has_key THEN 'missing_key' END,
      CASE WHEN NOT has_value THEN 'missing_value' END,
      CASE WHEN has_key AND coalesce(NOT regexp_matches(person_id, '[^\x00-\x20]'), true) THEN 'blank_person_id' END,
      CASE WHEN kind <> 'name' AND has_key AND type IS NULL THEN 'missing_type' END,
      CASE WHEN kind = 'email' AND has_key AND type NOT IN ('ALTERNATE', 'HOME', 'OFFICE') THEN 'unknown_type'
           WHEN kind = 'phone' AND has_key AND type NOT IN ('CELL', 'LANDLINE') THEN 'unknown_type' END,
      CASE WHEN kind = 'email' AND has_value AND coalesce(NOT regexp_matches(address, '[^\x00-\x20]'), true)
           THEN 'blank_address' END,
      CASE WHEN kind = 'phone' AND has_value AND coalesce(NOT regexp_matches(phone_number, '[^\x00-\x20]'), true)
           THEN 'blank_phone_number' END,
      CASE WHEN kind = 'name' AND has_value AND coalesce(NOT regexp_matches(first_name, '[^\x00-\x20]'), true)
           THEN 'blank_first_name' END,
      CASE WHEN kind = 'name' AND has_value AND coalesce(NOT regexp_matches(last_name, '[^\x00-\x20]'), true)
           THEN 'blank_last_name' END
    ], lambda x: x IS NOT NULL)) END AS reasons
  FROM requests_parsed
) j
