-- Reference SQL (DuckDB) over the landed tables, registered as views under their names.
-- Money is carried in integer cents; averages round half away from zero.
-- Transactions of accepted statement responses.
WITH flat AS (
    SELECT r.response_id, CAST(s.spos AS BIGINT) AS statement_pos, CAST(t.tpos AS BIGINT) AS seq,
        json_extract_string(s.st, '$.AccountId') AS account_id,
        json_extract_string(r.body, '$.RequestId') AS request_id,
        json_extract_string(r.body, '$.Login.Id') AS login_id,
        json_extract_string(t.tx, '$.Date') AS date,
        json_extract_string(t.tx, '$.Description') AS description,
        json_extract_string(t.tx, '$.Withdrawals') AS withdrawals,
        json_extract_string(t.tx, '$.Deposits') AS deposits,
        TRY_CAST(json_extract_string(t.tx, '$.Amount') AS DOUBLE) AS amount,
        json_extract_string(t.tx, '$.Type') AS type,
        CASE WHEN json_type(t.tx, '$.Balance') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN CAST(CAST(json_extract_string(t.tx, '$.Balance') AS DECIMAL(38, 2)) AS VARCHAR)
             ELSE json_extract_string(t.tx, '$.Balance') END AS balance
    FROM (SELECT * FROM statement_responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1) r,
        LATERAL (SELECT unnest(CAST(json_extract(r.body, '$.Statements') AS JSON[])) AS st, unnest(range(1, 1 + CAST(json_array_length(r.body, '$.Statements') AS BIGINT))) AS spos) s,
        LATERAL (SELECT unnest(CAST(json_extract(s.st, '$.Transactions') AS JSON[])) AS tx, unnest(range(1, 1 + CAST(json_array_length(s.st, '$.Transactions') AS BIGINT))) AS tpos) t
    WHERE r.status_code = 200 AND json_valid(r.body)
)
SELECT * FROM flat
