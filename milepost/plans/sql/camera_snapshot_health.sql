WITH frames AS (
    SELECT DISTINCT *,
           CASE WHEN coalesce(snapshot, '') = '' THEN 'missing'
                WHEN length(snapshot) % 4 = 0
                     AND regexp_full_match(snapshot, '[A-Za-z0-9+/]*={0,2}') THEN 'sound'
                ELSE 'broken' END AS health
    FROM traffic_data
    WHERE camera_id IS NOT NULL AND ts IS NOT NULL
)
SELECT camera_id, timezone('UTC', ts)::DATE AS event_date, count(*) AS frames,
       count(*) FILTER (health = 'missing') AS missing_frames,
       count(*) FILTER (health = 'broken') AS broken_frames,
       count(DISTINCT snapshot) FILTER (health = 'sound') AS distinct_images,
       sum(if(health = 'sound', length(rtrim(snapshot, '=')) * 6 // 8, 0))::BIGINT AS image_bytes
FROM frames
GROUP BY ALL
