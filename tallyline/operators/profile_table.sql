-- Reference SQL (DuckDB) over the landed tables, registered as views under their names.
-- Money is carried in integer cents; averages round half away from zero.
-- Name, type and non-NULL count of each bronze column.
SELECT 1 AS position, 'batch_id' AS column_name, 'bigint' AS data_type, CAST(count(batch_id) AS BIGINT) AS non_null FROM bronze_transactions
UNION ALL
SELECT 2 AS position, 'line_no' AS column_name, 'bigint' AS data_type, CAST(count(line_no) AS BIGINT) AS non_null FROM bronze_transactions
UNION ALL
SELECT 3 AS position, 'loaded_at' AS column_name, 'timestamp_ntz' AS data_type, CAST(count(loaded_at) AS BIGINT) AS non_null FROM bronze_transactions
UNION ALL
SELECT 4 AS position, 'username' AS column_name, 'string' AS data_type, CAST(count(username) AS BIGINT) AS non_null FROM bronze_transactions
UNION ALL
SELECT 5 AS position, 'email' AS column_name, 'string' AS data_type, CAST(count(email) AS BIGINT) AS non_null FROM bronze_transactions
UNION ALL
SELECT 6 AS position, 'address' AS column_name, 'string' AS data_type, CAST(count(address) AS BIGINT) AS non_null FROM bronze_transactions
UNION ALL
SELECT 7 AS position, 'financial_institution' AS column_name, 'string' AS data_type, CAST(count(financial_institution) AS BIGINT) AS non_null FROM bronze_transactions
UNION ALL
SELECT 8 AS position, 'employer_name' AS column_name, 'string' AS data_type, CAST(count(employer_name) AS BIGINT) AS non_null FROM bronze_transactions
UNION ALL
SELECT 9 AS position, 'login_id' AS column_name, 'string' AS data_type, CAST(count(login_id) AS BIGINT) AS non_null FROM bronze_transactions
UNION ALL
SELECT 10 AS position, 'request_id' AS column_name, 'string' AS data_type, CAST(count(request_id) AS BIGINT) AS non_null FROM bronze_transactions
UNION ALL
SELECT 11 AS position, 'request_date_time' AS column_name, 'string' AS data_type, CAST(count(request_date_time) AS BIGINT) AS non_null FROM bronze_transactions
UNION ALL
SELECT 12 AS position, 'request_status' AS column_name, 'string' AS data_type, CAST(count(request_status) AS BIGINT) AS non_null FROM bronze_transactions
UNION ALL
SELECT 13 AS position, 'days_detected' AS column_name, 'string' AS data_type, CAST(count(days_detected) AS BIGINT) AS non_null FROM bronze_transactions
UNION ALL
SELECT 14 AS position, 'tag' AS column_name, 'string' AS data_type, CAST(count(tag) AS BIGINT) AS non_null FROM bronze_transactions
UNION ALL
SELECT 15 AS position, 'account_name' AS column_name, 'string' AS data_type, CAST(count(account_name) AS BIGINT) AS non_null FROM bronze_transactions
UNION ALL
SELECT 16 AS position, 'account_number' AS column_name, 'string' AS data_type, CAST(count(account_number) AS BIGINT) AS non_null FROM bronze_transactions
UNION ALL
SELECT 17 AS position, 'account_type' AS column_name, 'string' AS data_type, CAST(count(account_type) AS BIGINT) AS non_null FROM bronze_transactions
UNION ALL
SELECT 18 AS position, 'account_balance' AS column_name, 'string' AS data_type, CAST(count(account_balance) AS BIGINT) AS non_null FROM bronze_transactions
UNION ALL
SELECT 19 AS position, 'date' AS column_name, 'string' AS data_type, CAST(count(date) AS BIGINT) AS non_null FROM bronze_transactions
UNION ALL
SELECT 20 AS position, 'description' AS column_name, 'string' AS data_type, CAST(count(description) AS BIGINT) AS non_null FROM bronze_transactions
UNION ALL
SELECT 21 AS position, 'category' AS column_name, 'string' AS data_type, CAST(count(category) AS BIGINT) AS non_null FROM bronze_transactions
UNION ALL
SELECT 22 AS position, 'subcategory' AS column_name, 'string' AS data_type, CAST(count(subcategory) AS BIGINT) AS non_null FROM bronze_transactions
UNION ALL
SELECT 23 AS position, 'withdrawals' AS column_name, 'string' AS data_type, CAST(count(withdrawals) AS BIGINT) AS non_null FROM bronze_transactions
UNION ALL
SELECT 24 AS position, 'deposits' AS column_name, 'string' AS data_type, CAST(count(deposits) AS BIGINT) AS non_null FROM bronze_transactions
UNION ALL
SELECT 25 AS position, 'balance' AS column_name, 'string' AS data_type, CAST(count(balance) AS BIGINT) AS non_null FROM bronze_transactions
UNION ALL
SELECT 26 AS position, 'amount' AS column_name, 'double' AS data_type, CAST(count(amount) AS BIGINT) AS non_null FROM bronze_transactions
UNION ALL
SELECT 27 AS position, 'type' AS column_name, 'string' AS data_type, CAST(count(type) AS BIGINT) AS non_null FROM bronze_transactions
UNION ALL
SELECT 28 AS position, 'account_id' AS column_name, 'string' AS data_type, CAST(count(account_id) AS BIGINT) AS non_null FROM bronze_transactions
