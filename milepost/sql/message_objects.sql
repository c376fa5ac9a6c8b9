-- Each message with the JSON object that starts it: its shortest valid prefix that ends in a brace.
SELECT * EXCLUDE (parts),
       list_filter(
           [array_to_string(parts[:n], '}') || '}' FOR n IN range(1, len(parts))],
           lambda prefix: regexp_matches(prefix, '^\s*\{') AND json_valid(prefix)
       )[1]::JSON AS object
FROM (SELECT *, string_split(try(decode(msg_value)), '}') AS parts FROM feed_messages)
