SELECT topic, partition_no, msg_offset, ts,
       CASE WHEN ts IS NULL THEN 'no_time'
            WHEN max(epoch_us(ts)) OVER earlier - epoch_us(ts) > 120000000 THEN 'late'
            ELSE 'on_time' END AS timeliness
FROM {{decoded_messages}}
WINDOW earlier AS (
    PARTITION BY topic, partition_no ORDER BY msg_offset
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
