WITH said(run_id, part, turn_no, speaker, turn_text) AS (
    SELECT run_id, 1, 0, 'system', system_text FROM agent_runs
    UNION SELECT run_id, 2, turn_no, speaker, turn_text FROM agent_turns WHERE slot = 'chat_history'
    UNION SELECT run_id, 3, 0, 'human', question FROM agent_runs
    UNION SELECT run_id, 4, turn_no, speaker, turn_text FROM agent_turns
          WHERE slot = 'agent_scratchpad'
)
SELECT run_id, count(*)::INTEGER AS messages,
       string_agg(speaker || ': ' || turn_text, chr(10) ORDER BY part, turn_no, speaker, turn_text)
           AS prompt
FROM said
WHERE turn_no IS NOT NULL AND speaker IS NOT NULL AND turn_text IS NOT NULL
  AND run_id IN (SELECT run_id FROM agent_runs WHERE question IS NOT NULL)
GROUP BY run_id
