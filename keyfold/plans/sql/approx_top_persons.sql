-- People holding at least one percent of a log's distinct records, with their exact share.
WITH p AS (SELECT kind, person_id, count(DISTINCT seq) AS records FROM merged_log GROUP BY ALL),
t AS (SELECT kind, sum(records) AS total FROM p GROUP BY kind)
SELECT kind, person_id, records / total AS share_estimate
FROM p JOIN t USING (kind) WHERE records / total >= 0.01
