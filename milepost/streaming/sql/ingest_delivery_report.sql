SELECT topic, partition_no, count(*) AS messages,
       count(*) FILTER (id IS NULL OR ts IS NULL) AS rejected,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       last_offset - first_offset + 1 - count(DISTINCT msg_offset) AS missing_offsets
FROM {{decoded_messages}}
GROUP BY topic, partition_no
