-- Records, tombstones and distinct people per log and UTC day.
SELECT kind, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE is_delete) AS tombstones, count(DISTINCT person_id) AS persons
FROM merged_log GROUP BY ALL
