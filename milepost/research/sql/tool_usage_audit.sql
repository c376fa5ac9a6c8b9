WITH answers AS (
    SELECT * FROM {{decode_research_answers}} WHERE status = 'ok'
), claims AS (
    SELECT DISTINCT run_id, unnest(tools_used) AS tool_name, true AS claimed FROM answers
), calls AS (
    SELECT DISTINCT run_id, tool_name, true AS was_called
    FROM agent_turns SEMI JOIN answers USING (run_id)
    WHERE speaker = 'ai' AND tool_name IS NOT NULL
)
SELECT tool_name, count(claimed) AS runs_claiming, count(was_called) AS runs_calling,
       count(*) - count(was_called) AS claimed_only, count(*) - count(claimed) AS called_only
FROM claims FULL JOIN calls USING (run_id, tool_name)
GROUP BY tool_name
