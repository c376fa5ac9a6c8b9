WITH postings AS (
    SELECT *, sum(tf) OVER (PARTITION BY doc_id) AS length, count(*) OVER (PARTITION BY word) AS df
    FROM {{document_words}}
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n, sum(tf) / n AS mean_length FROM postings
), scores AS (
    SELECT item_id, doc_id,
           sum(ln(1 + (n - df + 0.5) / (df + 0.5))
               * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * length / mean_length))) AS score
    FROM {{query_words}} JOIN postings USING (word), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY round(score, 6) DESC, doc_id))::INTEGER
           AS hit_rank,
       doc_id, score
FROM scores
QUALIFY hit_rank <= 10
