-- Silver rows with a NULL or blank request_id.
-- After: analysis_steps
SELECT batch_id, line_no, loaded_at, username, email, address, financial_institution, employer_name, login_id, request_id, request_date_time, request_status, days_detected, tag, account_name, account_number, account_type, account_balance, date, description, category, subcategory, withdrawals, deposits, balance, amount, type, account_id FROM silver WHERE request_id IS NULL OR trim(request_id) = ''
