SELECT cited_source, count(DISTINCT run_id) AS citing_runs,
       (dense_rank() OVER (ORDER BY count(DISTINCT run_id) DESC))::INTEGER AS source_rank,
       min(article_id) AS article_id
FROM (SELECT run_id, unnest(sources) AS cited_source FROM {{decode_research_answers}})
LEFT JOIN articles ON url = cited_source
GROUP BY cited_source
