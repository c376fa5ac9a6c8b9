WITH files AS (
    SELECT file_path,
           string_split(replace(file_text, e'\r\n', e'\n'), e'--- Research Output ---\n')[2:]
               AS notes
    FROM note_files
), notes AS (
    SELECT file_path, generate_subscripts(notes, 1)::INTEGER AS note_no, unnest(notes) AS note
    FROM files
), parts AS (
    SELECT *, regexp_extract(note, '^Timestamp: (\d{8}_\d{6})\n\n', 1) AS stamp,
           regexp_replace(note, '^Timestamp: [^\n]*\n\n', '') AS rest
    FROM notes
)
SELECT file_path, note_no, try_strptime(stamp, '%Y%m%d_%H%M%S') AT TIME ZONE 'UTC' AS saved_at,
       ends_with(rest, e'\n\n') AS is_complete, regexp_replace(rest, '\n\n$', '') AS body
FROM parts
