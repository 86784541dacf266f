-- The non-blank lines of listed files, with their status and typed fields.
WITH pieces AS (
    SELECT line_id, source,
        list_transform(string_split(line, ','), lambda f: trim(f, e' \t\r')) AS fields
    FROM site_lines JOIN sites USING (file_name)
    WHERE trim(line, e' \t\r') <> ''
), judged AS (
    SELECT *, CASE
        WHEN len(fields) <> 14 THEN 'field_count'
        WHEN list_bool_and(list_transform(fields,
            lambda f: regexp_full_match(f, '\??|-?([0-9]+\.?[0-9]*|\.[0-9]+)'))) THEN 'ok'
        ELSE 'bad_number' END AS status
    FROM pieces
)
SELECT
    line_id,
    source,
    status,
    CASE WHEN status = 'ok' THEN try_cast(fields[1] AS DOUBLE) END AS age,
    CASE WHEN status = 'ok' THEN try_cast(fields[2] AS DOUBLE) END AS sex,
    CASE WHEN status = 'ok' THEN try_cast(fields[3] AS DOUBLE) END AS cp,
    CASE WHEN status = 'ok' THEN try_cast(fields[4] AS DOUBLE) END AS trestbps,
    CASE WHEN status = 'ok' THEN try_cast(fields[5] AS DOUBLE) END AS chol,
    CASE WHEN status = 'ok' THEN try_cast(fields[6] AS DOUBLE) END AS fbs,
    CASE WHEN status = 'ok' THEN try_cast(fields[7] AS DOUBLE) END AS restecg,
    CASE WHEN status = 'ok' THEN try_cast(fields[8] AS DOUBLE) END AS thalach,
    CASE WHEN status = 'ok' THEN try_cast(fields[9] AS DOUBLE) END AS exang,
    CASE WHEN status = 'ok' THEN try_cast(fields[10] AS DOUBLE) END AS oldpeak,
    CASE WHEN status = 'ok' THEN try_cast(fields[11] AS DOUBLE) END AS slope,
    CASE WHEN status = 'ok' THEN try_cast(fields[12] AS DOUBLE) END AS ca,
    CASE WHEN status = 'ok' THEN try_cast(fields[13] AS DOUBLE) END AS thal,
    CASE WHEN status = 'ok' THEN try_cast(fields[14] AS DOUBLE) END AS target
FROM judged
