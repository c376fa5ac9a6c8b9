SELECT run_id, said_at AS saved_at,
       concat_ws(
           chr(10), '--- Research Output ---',
           'Timestamp: ' || strftime(timezone('UTC', said_at), '%Y%m%d_%H%M%S'),
           '', turn_text, '', ''
       ) AS note
FROM (
    SELECT DISTINCT run_id, said_at, turn_text FROM agent_turns
    WHERE speaker = 'ai' AND tool_name = 'save_txt_to_file'
)
WHERE said_at IS NOT NULL AND turn_text IS NOT NULL
