SELECT feed, id, device_id, ts
FROM {{all_records}} LEFT JOIN {{stream_first_arrival}} USING (device_id)
WHERE device_id IS NOT NULL AND ts < coalesce(arrived_ts, 'infinity')
