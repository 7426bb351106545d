-- Reference SQL (DuckDB) over the landed tables, registered as views under their names.
-- Money is carried in integer cents; averages round half away from zero.
-- The flattened registry.
WITH accounts AS (
    SELECT entry_no, account_id, account_number, account_type, balance.current AS current_balance,
        holder.name AS holder_name, holder.email AS holder_email, institution, statement_file
    FROM bank_accounts
)
SELECT * FROM accounts
