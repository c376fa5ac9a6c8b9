SELECT feed, id, sum(times)::BIGINT AS copies, count(*) AS versions,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT *, count(*) AS times FROM {{whole_records}} WHERE id IS NOT NULL GROUP BY ALL)
GROUP BY feed, id
HAVING copies > 1
