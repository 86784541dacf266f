-- Each upload's header names and data lines.
SELECT upload_id, coalesce(string_split(lines[1], ','), []) AS header, lines[2:] AS data_lines
FROM (
    SELECT upload_id, list_filter(
        regexp_split_to_array(regexp_replace(content, '^' || chr(65279), ''), '\r?\n'),
        lambda l: trim(l, e' \t\r') <> '') AS lines
    FROM uploads
)
