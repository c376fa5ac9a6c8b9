SELECT item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, doc_id))::INTEGER
           AS hit_rank,
       doc_id, count(*)::INTEGER AS score
FROM {{query_words}} JOIN {{document_words}} USING (word)
GROUP BY item_id, doc_id
QUALIFY hit_rank <= 10
