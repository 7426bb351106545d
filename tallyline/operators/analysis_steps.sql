-- The steps from landed rows to credit metrics, which many of the reference queries begin with.
WITH filled AS (
    SELECT batch_id, line_no, CAST(loaded_at AS TIMESTAMP) AS loaded_at,
        coalesce(username, '') AS username,
        coalesce(email, '') AS email,
        coalesce(address, '') AS address,
        coalesce(financial_institution, '') AS financial_institution,
        coalesce(employer_name, '') AS employer_name,
        coalesce(login_id, '') AS login_id,
        coalesce(request_id, '') AS request_id,
        coalesce(request_date_time, '') AS request_date_time,
        coalesce(request_status, '') AS request_status,
        coalesce(days_detected, '') AS days_detected,
        coalesce(tag, '') AS tag,
        coalesce(account_name, '') AS account_name,
        coalesce(account_number, '') AS account_number,
        coalesce(account_type, '') AS account_type,
        coalesce(account_balance, '') AS account_balance,
        coalesce(date, '') AS date,
        coalesce(description, '') AS description,
        coalesce(category, '') AS category,
        coalesce(subcategory, '') AS subcategory,
        coalesce(withdrawals, '') AS withdrawals,
        coalesce(deposits, '') AS deposits,
        coalesce(balance, '') AS balance,
        CASE WHEN amount IS NULL OR isnan(amount) THEN 0.0 ELSE amount END AS amount,
        coalesce(type, '') AS type, coalesce(account_id, '') AS account_id
    FROM bronze_transactions
),
silver AS (
    SELECT * FROM filled
    QUALIFY batch_id = min(batch_id) OVER (PARTITION BY email, request_id, date, description)
),
typed AS (
    SELECT *,
        TRY_CAST(substr(trim(date), 1, 10) AS DATE) AS day,
        CAST(TRY_CAST(replace(trim(account_balance), ',', '') AS DECIMAL(18, 2)) * 100 AS BIGINT) AS ab_c,
        CAST(TRY_CAST(replace(trim(deposits), ',', '') AS DECIMAL(18, 2)) * 100 AS BIGINT) AS dep_c,
        CAST(TRY_CAST(replace(trim(withdrawals), ',', '') AS DECIMAL(18, 2)) * 100 AS BIGINT) AS wd_c,
        CAST(TRY_CAST(replace(trim(balance), ',', '') AS DECIMAL(18, 2)) * 100 AS BIGINT) AS bal_c,
        CAST(TRY_CAST(replace(trim(deposits), ',', '') AS DECIMAL(18, 2)) * 100 AS BIGINT) > 0 AS is_revenue,
        CAST(TRY_CAST(replace(trim(withdrawals), ',', '') AS DECIMAL(18, 2)) * 100 AS BIGINT) > 0 AS is_debit
    FROM silver
    WHERE regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(substr(trim(date), 1, 10) AS DATE) IS NOT NULL
),
login_anchor AS (
    SELECT login_id, max(day) AS anchor FROM typed GROUP BY login_id
),
txn AS (
    SELECT t.*, l.anchor FROM typed t JOIN login_anchor l USING (login_id)
),
app_anchor AS (
    SELECT email, request_id, max(anchor) AS a FROM txn GROUP BY email, request_id
),
days AS (
    SELECT email, request_id, day, sum(bal_c) AS bs, count(bal_c) AS bn,
        sum(CASE WHEN is_revenue THEN dep_c ELSE 0 END) AS rev,
        sum(CASE WHEN is_debit THEN wd_c ELSE 0 END) AS deb,
        bool_or(coalesce(is_revenue, false)) AS has_rev
    FROM txn GROUP BY email, request_id, day
),
doy AS (
    SELECT email, request_id, dayofyear(day) AS g, sum(rev) AS tot FROM days GROUP BY ALL
),
wk AS (
    SELECT email, request_id, weekofyear(day) AS g, sum(rev) AS tot FROM days GROUP BY ALL
),
spine AS (
    SELECT email, request_id, a, CAST(a - 364 + CAST(i AS INTEGER) AS DATE) AS date
    FROM app_anchor, range(0, 365) r(i)
),
joined AS (
    SELECT s.email, s.request_id, s.date, s.a,
        CASE WHEN d.bn > 0 THEN sign(CAST(d.bs AS BIGINT)) * ((2 * abs(CAST(d.bs AS BIGINT)) + d.bn) // (2 * d.bn)) END AS mean_c,
        CASE WHEN d.has_rev THEN CAST(doy.tot AS BIGINT) END AS daily_c,
        CASE WHEN d.has_rev THEN CAST(wk.tot AS BIGINT) END AS weekly_c
    FROM spine s
    LEFT JOIN days d ON d.email = s.email AND d.request_id = s.request_id AND d.day = s.date
    LEFT JOIN doy ON doy.email = s.email AND doy.request_id = s.request_id AND doy.g = dayofyear(s.date)
    LEFT JOIN wk ON wk.email = s.email AND wk.request_id = s.request_id AND wk.g = weekofyear(s.date)
),
daily AS (
    SELECT *, last_value(mean_c IGNORE NULLS) OVER (
        PARTITION BY email, request_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rev_c
    FROM joined
),
periods AS (
    SELECT email, request_id,
        coalesce(sum(CASE WHEN is_revenue THEN dep_c END), 0) AS rev_t,
        coalesce(sum(CASE WHEN is_revenue AND day >= anchor - 90 THEN dep_c END), 0) AS rev_90,
        coalesce(sum(CASE WHEN is_revenue AND day >= anchor - 180 AND day < anchor - 90 THEN dep_c END), 0) AS rev_180,
        coalesce(sum(CASE WHEN is_debit THEN wd_c END), 0) AS deb_t,
        coalesce(sum(CASE WHEN is_debit AND day >= anchor - 90 THEN wd_c END), 0) AS deb_90,
        coalesce(sum(CASE WHEN is_debit AND day >= anchor - 180 AND day < anchor - 90 THEN wd_c END), 0) AS deb_180,
        CAST(max(day) - min(day) + 1 AS BIGINT) AS n_days
    FROM txn GROUP BY email, request_id
),
latest AS (
    SELECT email, request_id, bal_c AS latest_c FROM txn
    QUALIFY row_number() OVER (PARTITION BY email, request_id ORDER BY day DESC, batch_id DESC, line_no DESC) = 1
),
adb AS (
    SELECT email, request_id,
        CAST(sum(rev_c) FILTER (WHERE date > a - 180) AS BIGINT) AS s,
        count(rev_c) FILTER (WHERE date > a - 180) AS n
    FROM daily GROUP BY email, request_id
),
awr AS (
    SELECT email, request_id, CAST(sum(weekly_c) AS BIGINT) AS s, count(*) AS n
    FROM (SELECT DISTINCT email, request_id, weekofyear(date) AS w, weekly_c FROM daily WHERE weekly_c IS NOT NULL)
    GROUP BY email, request_id
),
rounded AS (
    SELECT p.email, p.request_id, p.rev_t, p.rev_90, p.rev_180, p.deb_t, p.deb_90, p.deb_180, l.latest_c,
        CASE WHEN adb.n > 0 THEN sign(CAST(adb.s AS BIGINT)) * ((2 * abs(CAST(adb.s AS BIGINT)) + adb.n) // (2 * adb.n)) END AS adb_c,
        CASE WHEN awr.n > 0 THEN sign(CAST(awr.s AS BIGINT)) * ((2 * abs(CAST(awr.s AS BIGINT)) + awr.n) // (2 * awr.n)) END AS awr_c,
        CASE WHEN p.n_days > 0 THEN sign(CAST(p.rev_t AS BIGINT)) * ((2 * abs(CAST(p.rev_t AS BIGINT)) + p.n_days) // (2 * p.n_days)) END AS adr_c,
        CASE WHEN p.n_days > 0 THEN sign(CAST(p.deb_t AS BIGINT)) * ((2 * abs(CAST(p.deb_t AS BIGINT)) + p.n_days) // (2 * p.n_days)) END AS ade_c
    FROM periods p
    JOIN latest l USING (email, request_id)
    LEFT JOIN adb USING (email, request_id)
    LEFT JOIN awr USING (email, request_id)
),
metrics AS (
    SELECT request_id, email,
        CAST(rev_t AS DOUBLE) / 100 AS revenue_total_credit,
        CAST(rev_t AS DOUBLE) / 100 AS revenue_total,
        CAST(rev_90 AS DOUBLE) / 100 AS revenue_recent_90d,
        CAST(rev_180 AS DOUBLE) / 100 AS revenue_91_to_180d,
        CAST(deb_t AS DOUBLE) / 100 AS debits_total,
        CAST(deb_90 AS DOUBLE) / 100 AS debits_recent_90d,
        CAST(deb_180 AS DOUBLE) / 100 AS debits_91_to_180d,
        CAST(0 AS INTEGER) AS credit_card_payments,
        CAST(0 AS INTEGER) AS credit_card_recent_90d,
        CAST(0 AS INTEGER) AS credit_card_91_to_180d,
        CAST(adb_c AS DOUBLE) / 100 AS average_daily_balance_across_bank_accounts,
        CAST(latest_c AS DOUBLE) / 100 AS most_recent_balance_across_bank_accounts,
        CAST(2 * rev_t AS DOUBLE) / 100 AS estimated_annual_revenue,
        CAST(adb_c AS DOUBLE) / 100 AS average_daily_balance,
        CAST(adr_c AS DOUBLE) / 100 AS average_daily_revenue,
        CAST(ade_c AS DOUBLE) / 100 AS average_daily_expense,
        CASE WHEN latest_c IS NULL THEN NULL
             WHEN 2 * rev_t > latest_c THEN CAST(2 * rev_t AS DOUBLE) / 100
             ELSE CAST(latest_c AS DOUBLE) / 100 END AS smart_revenue,
        CAST(0 AS INTEGER) AS existing_debt_payments_consideration,
        CAST(awr_c AS DOUBLE) / 100 AS average_weekly_revenue
    FROM rounded
)
