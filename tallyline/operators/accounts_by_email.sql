-- Reference SQL (DuckDB) over the landed tables, registered as views under their names.
-- Money is carried in integer cents; averages round half away from zero.
-- Registry entries of each holder email, case and outer spaces ignored.
WITH accounts AS (
    SELECT entry_no, account_id, account_number, account_type, balance.current AS current_balance,
        holder.name AS holder_name, holder.email AS holder_email, institution, statement_file
    FROM bank_accounts
),
keyed AS (SELECT lower(trim(holder_email)) AS email, entry_no, account_id FROM accounts WHERE holder_email IS NOT NULL AND trim(holder_email) <> '')
SELECT email, entry_no, account_id, CAST(row_number() OVER (PARTITION BY email ORDER BY entry_no) AS BIGINT) AS position FROM keyed
