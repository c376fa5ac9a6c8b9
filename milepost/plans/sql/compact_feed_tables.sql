WITH versions AS (
    SELECT *, count(*) AS times FROM {{whole_records}} GROUP BY ALL
)
SELECT feed, timezone('UTC', ts)::DATE AS event_date, sum(times)::BIGINT AS rows_in,
       count(some_value) AS rows_out
FROM (
    SELECT *, coalesce(UNPACK(COLUMNS(* EXCLUDE (feed, times))::VARCHAR)) AS some_value
    FROM versions
)
GROUP BY ALL
