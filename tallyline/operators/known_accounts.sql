-- Reference SQL (DuckDB) over the landed tables, registered as views under their names.
-- Money is carried in integer cents; averages round half away from zero.
-- Whether each bronze account id has a statement file mapping.
WITH accounts AS (
    SELECT entry_no, account_id, account_number, account_type, balance.current AS current_balance,
        holder.name AS holder_name, holder.email AS holder_email, institution, statement_file
    FROM bank_accounts
),
mapped AS (SELECT DISTINCT account_id FROM accounts WHERE account_id IS NOT NULL AND trim(account_id) <> '' AND statement_file IS NOT NULL AND trim(statement_file) <> ''),
ids AS (SELECT DISTINCT account_id FROM bronze_transactions)
SELECT i.account_id, (m.account_id IS NOT NULL) AS known FROM ids i LEFT JOIN mapped m ON m.account_id = i.account_id
