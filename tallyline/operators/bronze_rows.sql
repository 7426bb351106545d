-- Reference SQL (DuckDB) over the landed tables, registered as views under their names.
-- Money is carried in integer cents; averages round half away from zero.
-- Bronze exactly as landed.
SELECT batch_id, line_no, CAST(loaded_at AS TIMESTAMP) AS loaded_at, username, email, address, financial_institution, employer_name, login_id, request_id, request_date_time, request_status, days_detected, tag, account_name, account_number, account_type, account_balance, date, description, category, subcategory, withdrawals, deposits, balance, amount, type, account_id FROM bronze_transactions
