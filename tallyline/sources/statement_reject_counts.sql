-- Reference SQL (DuckDB) over the landed tables, registered as views under their names.
-- Money is carried in integer cents; averages round half away from zero.
-- Landed statement responses per outcome.
WITH per AS (
    SELECT response_id, count(*) AS n, any_value(status_code) AS status_code, any_value(body) AS body FROM statement_responses GROUP BY response_id
), classified AS (
    SELECT response_id, n,
        CASE WHEN status_code <> 200 THEN 'failed'
             WHEN NOT json_valid(body) THEN 'unreadable'
             WHEN coalesce(list_sum(json_array_length(body, '$.Statements[*].Transactions')), 0) = 0 THEN 'empty'
             ELSE 'ok' END AS outcome
    FROM per
)
SELECT outcome, CAST(count(*) AS BIGINT) AS responses, CAST(sum(n - 1) AS BIGINT) AS repeats FROM classified GROUP BY outcome
