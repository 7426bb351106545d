-- Reference SQL (DuckDB) over the landed tables, registered as views under their names.
-- Money is carried in integer cents; averages round half away from zero.
-- Distinct statement-file header lines.
WITH f AS (
    SELECT regexp_replace(content, '^\x{FEFF}', '') AS body FROM statement_files
), h AS (
    SELECT regexp_extract(body, '^([^\r\n]*)', 1) AS header,
        len(list_filter(string_split_regex(body, '\r?\n')[2:], lambda x: x <> '')) AS data_lines
    FROM f
)
SELECT header, CAST(len(string_split(header, ',')) AS INTEGER) AS columns, CAST(count(*) AS BIGINT) AS files, CAST(sum(data_lines) AS BIGINT) AS data_lines
FROM h GROUP BY header
