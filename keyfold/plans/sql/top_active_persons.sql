-- The hundred people with the most distinct records.
WITH p AS (SELECT person_id, count(DISTINCT seq) AS records FROM merged_log GROUP BY person_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY records DESC, person_id) AS INTEGER) AS rank, person_id, records FROM p)
SELECT * FROM r WHERE rank <= 100
