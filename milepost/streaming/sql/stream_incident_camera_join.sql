SELECT DISTINCT device_id, report.id AS report_id, report.ts AS report_ts,
       frame.id AS frame_id, frame.ts AS frame_ts
FROM {{real_reports}} AS report JOIN traffic_data AS frame USING (device_id)
WHERE severity = 'High' AND report.id IS NOT NULL AND frame.id IS NOT NULL
  AND abs(epoch_us(report.ts) - epoch_us(frame.ts)) <= 120000000
