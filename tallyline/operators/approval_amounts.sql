-- Credit limit rounded toward zero to the approval step.
-- After: analysis_steps
,
factors AS (
    SELECT email, request_id,
        average_daily_balance / nullif(estimated_annual_revenue / 12.0, 0) AS average_daily_balance_to_estimated_monthly_revenue,
        CAST(existing_debt_payments_consideration AS DOUBLE) / nullif(estimated_annual_revenue, 0) AS debt_revenue_ratio,
        revenue_recent_90d / nullif(revenue_91_to_180d, 0) - 1.0 AS change_in_estimated_bank_revenue_qoq,
        most_recent_balance_across_bank_accounts / nullif(average_daily_balance, 0) AS current_balance_to_avg_balance_in_last_6_months,
        (debits_recent_90d - revenue_recent_90d) / 3.0 AS monthly_burn,
        CASE WHEN (debits_recent_90d - revenue_recent_90d) / 3.0 > 0
             THEN most_recent_balance_across_bank_accounts / ((debits_recent_90d - revenue_recent_90d) / 3.0) END AS runway_months
    FROM metrics
),
stacked AS (
    SELECT email, request_id, factor, value FROM factors
    UNPIVOT (value FOR factor IN (average_daily_balance_to_estimated_monthly_revenue, debt_revenue_ratio,
        change_in_estimated_bank_revenue_qoq, current_balance_to_avg_balance_in_last_6_months, monthly_burn, runway_months))
    WHERE value IS NOT NULL AND NOT isnan(value)
),
scored AS (
    SELECT s.email, s.request_id, b.score FROM stacked s JOIN score_bands b ON b.factor = s.factor
        AND (b.lower_bound IS NULL OR b.lower_bound <= s.value) AND (b.upper_bound IS NULL OR s.value < b.upper_bound)
),
scores AS (
    SELECT f.email, f.request_id, CAST(count(sc.score) AS INTEGER) AS factors_scored, avg(CAST(sc.score AS DOUBLE)) AS average_risk_score
    FROM factors f LEFT JOIN scored sc ON sc.email = f.email AND sc.request_id = f.request_id
    GROUP BY f.email, f.request_id
),
tiered AS (
    SELECT s.email, s.request_id, s.average_risk_score, t.risk_tier
    FROM scores s LEFT JOIN tier_terms t ON s.average_risk_score IS NOT NULL
        AND (t.min_score IS NULL OR t.min_score <= s.average_risk_score) AND (t.max_score IS NULL OR s.average_risk_score < t.max_score)
),
lines AS (
    SELECT ti.email, ti.request_id, ti.risk_tier, ti.average_risk_score,
        CASE WHEN tt.risk_tier IS NOT NULL THEN tt.capacity_pct * m.estimated_annual_revenue END AS debt_maximum_capacity,
        CASE WHEN tt.risk_tier IS NOT NULL THEN CAST(m.existing_debt_payments_consideration AS DOUBLE) END AS debt_used,
        CASE WHEN tt.risk_tier IS NOT NULL THEN greatest(tt.capacity_pct * m.estimated_annual_revenue - CAST(m.existing_debt_payments_consideration AS DOUBLE), 0.0) END AS debt_remaining_capacity,
        CASE WHEN tt.risk_tier IS NOT NULL THEN tt.guardrail END AS debt_guardrail,
        CASE WHEN tt.risk_tier IS NOT NULL THEN least(greatest(tt.capacity_pct * m.estimated_annual_revenue - CAST(m.existing_debt_payments_consideration AS DOUBLE), 0.0), tt.guardrail) END AS credit_limit,
        tt.approval_step
    FROM tiered ti LEFT JOIN metrics m ON m.email = ti.email AND m.request_id = ti.request_id
    LEFT JOIN tier_terms tt ON tt.risk_tier = ti.risk_tier
),
approvals AS (
    SELECT *, CASE WHEN approval_step IS NOT NULL AND approval_step <> 0 AND credit_limit IS NOT NULL
        THEN sign(credit_limit) * floor(abs(credit_limit) / approval_step) * approval_step END AS credit_approval_amount
    FROM lines
)
SELECT email, request_id, credit_limit, credit_approval_amount FROM approvals
