WITH fields AS (
    SELECT topic, broker_ts, field.key AS field_name,
           CASE field.type
               WHEN 'VARCHAR' THEN 'string'
               WHEN 'BIGINT' THEN 'integer'
               WHEN 'UBIGINT' THEN 'integer'
               WHEN 'DOUBLE' THEN if(regexp_full_match(field.value, '-?\d+'), 'integer', 'float')
               ELSE lower(field.type)
           END AS json_kind
    FROM {{message_objects}}, json_each(object) AS field
    QUALIFY row_number() OVER (
        PARTITION BY topic, partition_no, msg_offset, field.key ORDER BY field.id DESC
    ) = 1
)
SELECT topic, field_name, json_kind, count(*) AS messages,
       min(broker_ts) AS first_seen, max(broker_ts) AS last_seen
FROM fields
GROUP BY ALL
