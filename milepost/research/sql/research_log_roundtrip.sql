WITH note_files AS (SELECT '' AS file_path, note AS file_text FROM {{save_research_notes}})
SELECT saved_at, is_complete, body FROM {{parse_research_notes}}
