"""DuckDB SQL equivalent of the ``saved_category_encoder`` job."""

from shoalkit.sources.sheets import MISSING_TOKENS
from shoalkit.sources.tables import TEXT_COLUMNS

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*")?[^,\n]*'
_CODE_EXPRS = ", ".join(
    f"max(code) FILTER (column_name = '{name}') AS {prefix}_code"
    for prefix, name in zip(("location", "type", "state"), TEXT_COLUMNS)
)

# DuckDB cannot decode Latin-1, so each byte is read as a code point.
SAVED_CATEGORY_ENCODER = rf"""
    WITH counts AS (
        SELECT column_name, value, count(*) AS n
        FROM (UNPIVOT station_readings ON {", ".join(TEXT_COLUMNS)} INTO NAME column_name VALUE value) GROUP BY ALL),
    levels AS (
        SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS code FROM counts),
    codes AS (
        SELECT column_name, value, code FROM levels
        UNION ALL SELECT column_name, NULL, first(code ORDER BY n DESC, code) FROM levels GROUP BY column_name),
    texts AS (
        SELECT file_id,
            array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(content), '..')], '') AS text
        FROM station_files),
    sheets AS (
        SELECT file_id, [
            [
                if(field LIKE '"%"%', replace(regexp_replace(field, '^"((?:[^"]|"")*)"', '\1'), '""', '"'), field)
                FOR field IN regexp_extract_all(',' || regexp_replace(line, '\r?\n$', ''), ',({_CSV_FIELD_PATTERN})', 1)
            ]
            FOR line IN regexp_extract_all(text, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*\n?') IF NOT regexp_full_match(line, '(\r?\n)?')
        ] AS records
        FROM texts),
    records AS (
        SELECT file_id, [lower(regexp_replace(name, '[^A-Za-z0-9]', '', 'g')) FOR name IN records[1]] AS header,
            unnest(records[2:]) AS fields, unnest(range(1, len(records))) AS record_no
        FROM sheets),
    cells AS (
        SELECT file_id, record_no, wanted, fields[list_position(header, replace(wanted, '_', ''))] AS field
        FROM records, unnest({list(TEXT_COLUMNS)}) AS names (wanted) WHERE len(fields) <= len(header))
    SELECT file_id, record_no, {_CODE_EXPRS}
    FROM cells LEFT JOIN codes
        ON column_name = wanted AND value IS NOT DISTINCT FROM if(field IN {MISSING_TOKENS}, NULL, field)
    GROUP BY file_id, record_no"""
