WITH decoded AS {{decode_research_answers}}, fields AS (
    SELECT run_id, name, kind, json_type(answer, '$.' || name) AS sent,
           json_type(answer -> name, '$[*]') AS items
    FROM (
        SELECT run_id,
               TRY_CAST(regexp_replace(answer_text, '(?s)^\s*```(?:json)?(.*)```\s*$', '\1') AS JSON)
                   AS answer
        FROM decoded WHERE status = 'bad_fields'
    ), (VALUES ('topic', 'VARCHAR'), ('summary', 'VARCHAR'), ('sources', 'ARRAY'), ('tools_used', 'ARRAY'))
        declared(name, kind)
)
SELECT run_id, '$' AS error_path, status AS problem FROM decoded WHERE status IN ('no_text', 'not_json')
UNION ALL
SELECT run_id, name,
       CASE WHEN sent IS NULL THEN 'missing' WHEN kind = 'ARRAY' THEN 'not_list' ELSE 'not_string' END
FROM fields WHERE sent IS DISTINCT FROM kind
UNION ALL
SELECT run_id, name || '.' || (place - 1), 'not_string'
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM fields)
WHERE kind = 'ARRAY' AND sent = 'ARRAY' AND item <> 'VARCHAR'
