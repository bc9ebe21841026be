-- Person ids sharing a trimmed, lower-cased form with another id.
WITH p AS (SELECT person_id, count(DISTINCT seq) AS records FROM merged_log GROUP BY person_id),
n AS (SELECT *, lower(regexp_replace(person_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS normal_id FROM p),
v AS (SELECT *, count(*) OVER (PARTITION BY normal_id) AS variants FROM n)
SELECT person_id, normal_id, variants, records FROM v WHERE variants > 1
