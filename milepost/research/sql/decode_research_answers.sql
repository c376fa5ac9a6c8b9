WITH texts AS (
    SELECT run_id,
           CASE WHEN json_type(response, '$.output[0].text') = 'VARCHAR'
                THEN response ->> '$.output[0].text' END AS answer_text
    FROM (SELECT run_id, TRY_CAST(raw_response AS JSON) AS response FROM agent_runs)
), parsed AS (
    SELECT *,
           TRY_CAST(regexp_replace(answer_text, '(?s)^\s*```(?:json)?(.*)```\s*$', '\1') AS JSON)
               AS answer
    FROM texts
), checked AS (
    SELECT *,
           CASE
               WHEN answer_text IS NULL THEN 'no_text'
               WHEN json_type(answer) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
               WHEN json_type(answer, ['topic', 'summary', 'sources', 'tools_used'])
                    = ['VARCHAR', 'VARCHAR', 'ARRAY', 'ARRAY']
                    AND list_has_all(['VARCHAR'], json_type(answer, '$.sources[*]'))
                    AND list_has_all(['VARCHAR'], json_type(answer, '$.tools_used[*]')) THEN 'ok'
               ELSE 'bad_fields'
           END AS status,
           CASE WHEN status = 'ok' THEN answer END AS sound
    FROM parsed
)
SELECT run_id, status, answer_text, sound ->> 'topic' AS topic, sound ->> 'summary' AS summary,
       sound ->> '$.sources[*]' AS sources, sound ->> '$.tools_used[*]' AS tools_used
FROM checked
