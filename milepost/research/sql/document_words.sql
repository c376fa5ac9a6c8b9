-- How often each document has each of its words.
SELECT doc_id, word, count(*) AS tf
FROM (
    SELECT doc_id, lower(unnest(regexp_extract_all(text, '[\p{L}\p{N}]+'))) AS word FROM documents
)
GROUP BY doc_id, word
