WITH data_rows AS (
    SELECT upload_id, header, generate_subscripts(data_lines, 1)::INT AS row_no,
        string_split(unnest(data_lines), ',') AS fields
    FROM {upload_files}
), cells AS (
    SELECT upload_id, row_no, feature, trim(fields[list_position(header, feature)], e' \t\r') AS cell
    FROM data_rows, {features}
    QUALIFY bool_and(len(fields) = len(header)
        AND regexp_full_match(coalesce(cell, 'absent'), '|-?([0-9]+\.?[0-9]*|\.[0-9]+)')
    ) OVER (PARTITION BY upload_id)
), subjects AS (
    SELECT
        [upload_id, row_no] AS id,
        upload_id,
        row_no,
        max(try_cast(cell AS DOUBLE)) FILTER (feature = 'age') AS age,
        max(try_cast(cell AS DOUBLE)) FILTER (feature = 'trestbps') AS trestbps,
        max(try_cast(cell AS DOUBLE)) FILTER (feature = 'chol') AS chol,
        max(try_cast(cell AS DOUBLE)) FILTER (feature = 'thalach') AS thalach,
        max(try_cast(cell AS DOUBLE)) FILTER (feature = 'oldpeak') AS oldpeak,
        max(try_cast(cell AS DOUBLE)) FILTER (feature = 'sex') AS sex,
        max(try_cast(cell AS DOUBLE)) FILTER (feature = 'cp') AS cp,
        max(try_cast(cell AS DOUBLE)) FILTER (feature = 'fbs') AS fbs,
        max(try_cast(cell AS DOUBLE)) FILTER (feature = 'restecg') AS restecg,
        max(try_cast(cell AS DOUBLE)) FILTER (feature = 'exang') AS exang
    FROM cells
    GROUP BY upload_id, row_no
), models AS (
    SELECT * FROM saved_models WHERE model_version = '1.0'
)
SELECT subjects.* EXCLUDE (id), prediction, probability_no_disease, probability_disease,
    class_name AS label
FROM subjects JOIN {answers} USING (id)
