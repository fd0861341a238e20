"""The import of call files in DuckDB SQL over the raw tables, as an independent check on it."""

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_LINE_PATTERN = ",".join([_FIELD_PATTERN] * 6)

PARSED_CALL_LINES = f"""
WITH split AS (
    SELECT file_name, line_no, regexp_full_match(line_text, '{_LINE_PATTERN}') AS has_shape,
           regexp_extract(line_text, '^{_LINE_PATTERN}$', ['a', 'b', 'c', 'd', 'e', 'f']) AS raw
    FROM call_file_lines WHERE line_no <> 1
), unquoted AS (
    SELECT *, [nullif(if(starts_with(text, '"'), replace(text[2:-2], '""', '"'), text), '')
               FOR text IN [raw.a, raw.b, raw.c, raw.d, raw.e, raw.f]] AS field
    FROM split
), judged AS (
    SELECT *, CASE
        WHEN NOT has_shape THEN 'bad_shape'
        WHEN field[1] IS NULL THEN 'missing_id'
        WHEN field[3] IS DISTINCT FROM strftime(try_cast(field[3] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
            OR length(field[3]) <> 19 OR field[3] < '0001' THEN 'bad_time'
        WHEN NOT regexp_full_match(field[4], '-?[0-9]+')
            OR (field[4] IS NOT NULL AND try_cast(field[4] AS INTEGER) IS NULL) THEN 'bad_duration'
        ELSE 'ok' END AS status
    FROM unquoted
), accepted AS (
    SELECT file_name, line_no, status, if(status = 'ok', field, NULL) AS field FROM judged
)
SELECT file_name, line_no, status, field[1] AS connection_id, field[2] AS phone_number,
       field[3]::TIMESTAMP AS call_time, field[4]::INTEGER AS duration,
       field[5] AS is_international, field[6] AS is_roaming
FROM accepted
"""
