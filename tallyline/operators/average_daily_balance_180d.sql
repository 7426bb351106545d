-- Mean filled balance over the last 180 spine days.
-- After: analysis_steps
SELECT p.email, p.request_id, CAST(CASE WHEN adb.n > 0 THEN sign(CAST(adb.s AS BIGINT)) * ((2 * abs(CAST(adb.s AS BIGINT)) + adb.n) // (2 * adb.n)) END AS DOUBLE) / 100 AS average_daily_balance,
    CAST(CASE WHEN adb.n > 0 THEN sign(CAST(adb.s AS BIGINT)) * ((2 * abs(CAST(adb.s AS BIGINT)) + adb.n) // (2 * adb.n)) END AS DOUBLE) / 100 AS average_daily_balance_across_bank_accounts
FROM periods p LEFT JOIN adb USING (email, request_id)
