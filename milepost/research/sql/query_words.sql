-- The distinct words of each search query.
SELECT DISTINCT item_id, lower(unnest(regexp_extract_all(text, '[\p{L}\p{N}]+'))) AS word
FROM benchmark
