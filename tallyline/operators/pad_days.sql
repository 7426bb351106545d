-- Spine days with that day's transactions.
-- After: analysis_steps
SELECT s.email, s.request_id, s.date, CAST(t.bal_c AS DOUBLE) / 100 AS balance
FROM spine s LEFT JOIN txn t ON t.email = s.email AND t.request_id = s.request_id AND t.day = s.date
