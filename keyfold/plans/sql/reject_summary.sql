-- Rejected requests per endpoint and reason.
SELECT kind, reason, count(*) AS requests
FROM (SELECT kind, unnest(reasons) AS reason FROM requests_judged) r GROUP BY kind, reason
