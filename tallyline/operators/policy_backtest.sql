-- Tiers and limits under the policy tables beside those decided.
SELECT p.risk_tier AS policy_tier, d.risk_tier AS decided_tier, count(*) AS applications,
    CAST(sum(CAST(p.credit_limit AS DECIMAL(32, 6))) AS DOUBLE) AS policy_limit_total, CAST(sum(CAST(d.credit_limit AS DECIMAL(32, 6))) AS DOUBLE) AS decided_limit_total
FROM (
-- After: score_applications
) p JOIN (
-- After: flatten_decisions
) d ON d.entity_id = p.request_id AND d.has_data
GROUP BY p.risk_tier, d.risk_tier
