WITH played AS (
    SELECT model_replies.*
    FROM model_replies JOIN agent_runs USING (run_id)
    WHERE question IS NOT NULL
    QUALIFY bool_and(coalesce(len(tool_calls), 0) > 0) OVER (PARTITION BY run_id ORDER BY step_no)
), calls AS (
    SELECT run_id, replied_at, call.tool_name, call.tool_input,
           row_number() OVER (PARTITION BY run_id ORDER BY step_no, place) - 1 AS call_no
    FROM (SELECT *, unnest(tool_calls) AS call, generate_subscripts(tool_calls, 1) AS place FROM played)
), asked AS (
    SELECT DISTINCT tool_name, tool_input,
           lower(unnest(regexp_extract_all(tool_input, '[\p{L}\p{N}]+'))) AS word
    FROM calls
), held AS (
    SELECT DISTINCT tool_name, article_id,
           lower(unnest(regexp_extract_all(if(tool_name = 'wiki', title, body), '[\p{L}\p{N}]+'))) AS word
    FROM articles, unnest(['search', 'wiki']) tools(tool_name)
), ranked AS (
    SELECT tool_name, tool_input, article_id,
           row_number() OVER (PARTITION BY tool_name, tool_input ORDER BY count(*) DESC, article_id) AS place
    FROM asked JOIN held USING (tool_name, word)
    GROUP BY tool_name, tool_input, article_id
), found AS (
    SELECT tool_name, tool_input,
           string_agg(if(tool_name = 'wiki', substring(body, 1, 100), body), chr(10) ORDER BY place) AS result
    FROM ranked JOIN articles USING (article_id)
    WHERE place <= if(tool_name = 'wiki', 1, 10)
    GROUP BY tool_name, tool_input
)
SELECT run_id, 'agent_scratchpad' AS slot, (2 * call_no + side)::INTEGER AS turn_no,
       replied_at AS said_at, speaker, tool_name,
       CASE
           WHEN speaker = 'ai' THEN tool_input
           WHEN tool_input IS NULL THEN 'Invalid call'
           WHEN tool_name IN ('search', 'wiki') THEN coalesce(result, '')
           WHEN tool_name = 'save_txt_to_file' THEN 'Data successfully saved to research_output.txt'
           ELSE 'Invalid call'
       END AS turn_text
FROM calls LEFT JOIN found USING (tool_name, tool_input), (VALUES (0, 'ai'), (1, 'tool')) sides(side, speaker)
