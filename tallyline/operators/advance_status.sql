-- Reference SQL (DuckDB) over the landed tables, registered as views under their names.
-- Money is carried in integer cents; averages round half away from zero.
-- The ledger moved on by final decisions.
WITH final AS (
    SELECT entity_id, http_status, received_at, jb,
        coalesce(json_type(jb, '$.data') = 'OBJECT', false) AS has_data
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS jb FROM decision_responses)
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY (http_status <> 202) DESC,
        CASE WHEN http_status <> 202 THEN received_at END DESC, CASE WHEN http_status <> 202 THEN response_id END DESC,
        CASE WHEN http_status = 202 THEN received_at END ASC, CASE WHEN http_status = 202 THEN response_id END ASC) = 1
),
decisions AS (
    SELECT entity_id, http_status, has_data, CAST(received_at AS TIMESTAMP) AS received_at,
        CASE WHEN has_data THEN TRY_CAST(json_extract_string(jb, '$.data.average_risk_score') AS DOUBLE) END AS average_risk_score,
        CASE WHEN has_data THEN TRY_CAST(json_extract_string(jb, '$.data.average_daily_balance_to_estimated_monthly_revenue') AS DOUBLE) END AS average_daily_balance_to_estimated_monthly_revenue,
        CASE WHEN has_data THEN TRY_CAST(json_extract_string(jb, '$.data.debt_revenue_ratio') AS DOUBLE) END AS debt_revenue_ratio,
        CASE WHEN has_data THEN TRY_CAST(json_extract_string(jb, '$.data.change_in_estimated_bank_revenue_qoq') AS DOUBLE) END AS change_in_estimated_bank_revenue_qoq,
        CASE WHEN has_data THEN TRY_CAST(json_extract_string(jb, '$.data.current_balance_to_avg_balance_in_last_6_months') AS DOUBLE) END AS current_balance_to_avg_balance_in_last_6_months,
        CASE WHEN has_data THEN TRY_CAST(json_extract_string(jb, '$.data.monthly_burn') AS DOUBLE) END AS monthly_burn,
        CASE WHEN has_data THEN TRY_CAST(json_extract_string(jb, '$.data.runway_months') AS DOUBLE) END AS runway_months,
        CASE WHEN has_data THEN TRY_CAST(json_extract_string(jb, '$.data.debt_maximum_capacity') AS DOUBLE) END AS debt_maximum_capacity,
        CASE WHEN has_data THEN TRY_CAST(json_extract_string(jb, '$.data.debt_used') AS DOUBLE) END AS debt_used,
        CASE WHEN has_data THEN TRY_CAST(json_extract_string(jb, '$.data.debt_remaining_capacity') AS DOUBLE) END AS debt_remaining_capacity,
        CASE WHEN has_data THEN TRY_CAST(json_extract_string(jb, '$.data.debt_guardrail') AS DOUBLE) END AS debt_guardrail,
        CASE WHEN has_data THEN TRY_CAST(json_extract_string(jb, '$.data.credit_limit') AS DOUBLE) END AS credit_limit,
        CASE WHEN has_data THEN TRY_CAST(json_extract_string(jb, '$.data.credit_approval_amount') AS DOUBLE) END AS credit_approval_amount,
        CASE WHEN has_data THEN TRY_CAST(json_extract_string(jb, '$.data.average_weekly_revenue') AS DOUBLE) END AS average_weekly_revenue,
        CASE WHEN has_data THEN TRY_CAST(json_extract_string(jb, '$.data.average_calculated_daily_revenue') AS DOUBLE) END AS average_calculated_daily_revenue,
        CASE WHEN has_data THEN TRY_CAST(json_extract_string(jb, '$.data.daily_withdrawal') AS DOUBLE) END AS daily_withdrawal,
        CASE WHEN has_data THEN TRY_CAST(json_extract_string(jb, '$.data.card_max_approval_amount') AS DOUBLE) END AS card_max_approval_amount,
        CASE WHEN has_data THEN TRY_CAST(json_extract_string(jb, '$.data.card_approval_amount') AS DOUBLE) END AS card_approval_amount,
        CASE WHEN has_data THEN json_extract_string(jb, '$.data.risk_tier') END AS risk_tier,
        CASE WHEN has_data THEN TRY_CAST(json_extract_string(jb, '$.data.length_multiplier_in_weeks') AS DOUBLE) END AS length_multiplier_in_weeks,
        CASE WHEN has_data THEN json_extract_string(jb, '$.data.repayment_frequency') END AS repayment_frequency,
        CASE WHEN has_data THEN TRY_CAST(json_extract_string(jb, '$.data.capital_max_approval_amount') AS DOUBLE) END AS capital_max_approval_amount,
        CASE WHEN has_data THEN TRY_CAST(json_extract_string(jb, '$.data.capital_mca_approval_amount') AS DOUBLE) END AS capital_mca_approval_amount,
        CASE WHEN has_data THEN TRY_CAST(json_extract_string(jb, '$.data.capital_approval_amount') AS DOUBLE) END AS capital_approval_amount
    FROM final
)
SELECT l.email, l.request_id,
    CASE WHEN l.status = 'COMPLETED' OR d.entity_id IS NULL THEN l.status
         WHEN d.has_data THEN 'SCORED' WHEN d.http_status = 202 THEN 'SENT' ELSE 'FAILED' END AS status,
    CASE WHEN (CASE WHEN l.status = 'COMPLETED' OR d.entity_id IS NULL THEN l.status
                    WHEN d.has_data THEN 'SCORED' WHEN d.http_status = 202 THEN 'SENT' ELSE 'FAILED' END) <> l.status
         THEN d.received_at ELSE CAST(l.updated_at AS TIMESTAMP) END AS updated_at
FROM application_status l LEFT JOIN decisions d ON d.entity_id = l.request_id
