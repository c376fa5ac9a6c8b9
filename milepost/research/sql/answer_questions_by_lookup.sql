WITH asked AS (
    SELECT DISTINCT run_id, lower(unnest(regexp_extract_all(question, '[\p{L}\p{N}]+'))) AS word
    FROM agent_runs
), titled AS (
    SELECT DISTINCT article_id, lower(unnest(regexp_extract_all(title, '[\p{L}\p{N}]+'))) AS word
    FROM articles
), best AS (
    SELECT run_id, article_id, count(*) AS shared
    FROM asked JOIN titled USING (word)
    GROUP BY run_id, article_id
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY count(*) DESC, article_id) = 1
)
SELECT run_id, article_id, coalesce(shared, 0)::INTEGER AS score, title, url,
       substring(body, 1, 100) AS snippet
FROM agent_runs LEFT JOIN best USING (run_id) LEFT JOIN articles USING (article_id)
