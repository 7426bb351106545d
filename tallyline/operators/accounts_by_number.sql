-- Reference SQL (DuckDB) over the landed tables, registered as views under their names.
-- Money is carried in integer cents; averages round half away from zero.
-- First registry account id per bronze account number.
WITH accounts AS (
    SELECT entry_no, account_id, account_number, account_type, balance.current AS current_balance,
        holder.name AS holder_name, holder.email AS holder_email, institution, statement_file
    FROM bank_accounts
),
firsts AS (
    SELECT account_number, account_id FROM accounts WHERE account_number IS NOT NULL AND trim(account_number) <> ''
    QUALIFY row_number() OVER (PARTITION BY account_number ORDER BY entry_no) = 1
),
numbers AS (SELECT DISTINCT account_number FROM bronze_transactions)
SELECT n.account_number, f.account_id FROM numbers n LEFT JOIN firsts f ON f.account_number = n.account_number
