-- Request bodies of all kinds, parsed; fields are null in malformed bodies and in non-object keys or values.
SELECT kind, request_id, received_at, body, bad,
       NOT bad AND coalesce(key_type = 'OBJECT', false) AS has_key,
       NOT bad AND coalesce(value_type = 'OBJECT', false) AS has_value,
       CASE WHEN NOT bad AND key_type = 'OBJECT' THEN body->'key'->>'personId' END AS person_id,
       CASE WHEN NOT bad AND key_type = 'OBJECT' THEN body->'key'->>'type' END AS type,
       CASE WHEN NOT bad AND value_type = 'OBJECT' THEN body->'value'->>'address' END AS address,
       CASE WHEN NOT bad AND value_type = 'OBJECT' THEN body->'value'->>'phoneNumber' END AS phone_number,
       CASE WHEN NOT bad AND value_type = 'OBJECT' THEN body->'value'->>'firstName' END AS first_name,
       CASE WHEN NOT bad AND value_type = 'OBJECT' THEN body->'value'->>'lastName' END AS last_name
FROM (
  SELECT *, CASE WHEN NOT bad THEN json_type(body->'key') END AS key_type,
            CASE WHEN NOT bad THEN json_type(body->'value') END AS value_type
  FROM (
    SELECT *, body IS NULL OR NOT coalesce(json_valid(body), false)
              OR coalesce(CASE WHEN json_valid(body) THEN json_type(body) END, '') <> 'OBJECT' AS bad
    FROM (SELECT 'email' AS kind, request_id, received_at, body FROM email_requests
          UNION ALL SELECT 'phone', request_id, received_at, body FROM phone_requests
          UNION ALL SELECT 'name', request_id, received_at, body FROM name_requests) r
  ) a
) b
