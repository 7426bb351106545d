"""Decision stage: risk factors, policy scoring, tiers, credit lines and the decision-service edge.

The credit policy is supplied by the caller as two tables: ``score_bands``
(score per factor range) and ``tier_terms`` (terms per risk tier). The
formulas for the six risk factors and the line assignment are this engine's
own starting definitions; they are not any lender's policy.

Policy tables are tiny but their join keys are not selective (six factor
names, a handful of tiers), so a shuffle join on them would put every
application of one factor in one task. They are broadcast after checking
their row count; a policy beyond that bound is joined by salting the
application side instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.schemas import APP_KEYS, DECISION_FIELDS, METRICS_COLUMNS, RISK_FACTORS

# Largest policy table (rows) joined by broadcast; larger ones use a salted join.
POLICY_BROADCAST_ROWS = 100_000
POLICY_SALT_BUCKETS = 64

# Metrics sent to the decision service, in document order (average_daily_expense is not sent).
REQUEST_METRICS = [c for c in METRICS_COLUMNS if c not in ("request_id", "email", "average_daily_expense")]


def policy_join(rows: DataFrame, policy: DataFrame, condition, how: str = "left",
                max_rows: int = POLICY_BROADCAST_ROWS) -> DataFrame:
    """Joins application rows to a small policy table on ``condition(rows, policy)``.

    Broadcasts the policy when its row count is within ``max_rows``; otherwise
    replicates it over salt buckets and spreads the rows over them, so no key
    of the policy gathers all applications in one task.
    """
    if policy.count() <= max_rows:
        return rows.join(F.broadcast(policy), condition(rows, policy), how)
    salted_policy = policy.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(POLICY_SALT_BUCKETS - 1))))
    salted_rows = rows.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(k) for k in APP_KEYS]), F.lit(POLICY_SALT_BUCKETS)))
    cond = condition(salted_rows, salted_policy) & (salted_rows["_salt"] == salted_policy["_salt"])
    return salted_rows.join(salted_policy, cond, how).drop(salted_rows["_salt"]).drop(salted_policy["_salt"])


def risk_factors(metrics: DataFrame) -> DataFrame:
    """Six risk factors per application (our own formulas); a zero divisor or NULL operand gives NULL."""
    adb = F.col("average_daily_balance")
    ear = F.col("estimated_annual_revenue")
    mrb = F.col("most_recent_balance_across_bank_accounts")
    burn = (F.col("debits_recent_90d") - F.col("revenue_recent_90d")) / F.lit(3.0)
    return metrics.select(
        *APP_KEYS,
        F.try_divide(adb, F.try_divide(ear, F.lit(12.0))).alias("average_daily_balance_to_estimated_monthly_revenue"),
        F.try_divide(F.col("existing_debt_payments_consideration").cast("double"), ear).alias("debt_revenue_ratio"),
        (F.try_divide(F.col("revenue_recent_90d"), F.col("revenue_91_to_180d")) - F.lit(1.0)).alias("change_in_estimated_bank_revenue_qoq"),
        F.try_divide(mrb, adb).alias("current_balance_to_avg_balance_in_last_6_months"),
        burn.alias("monthly_burn"),
        F.when(burn > 0, F.try_divide(mrb, burn)).alias("runway_months"),
    )


def _band_match(rows: DataFrame, bands: DataFrame) -> Column:
    return (
        (rows["factor"] == bands["factor"])
        & (bands["lower_bound"].isNull() | (bands["lower_bound"] <= rows["value"]))
        & (bands["upper_bound"].isNull() | (rows["value"] < bands["upper_bound"]))
    )


def score_factors(factors: DataFrame, bands: DataFrame) -> DataFrame:
    """Scores each non-NULL factor by its policy band and averages the scores per application."""
    stacked = factors.select(
        *APP_KEYS,
        F.explode(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).cast("double").alias("value")) for f in RISK_FACTORS])).alias("f"),
    ).select(*APP_KEYS, "f.factor", "f.value").filter(F.col("value").isNotNull() & ~F.isnan("value"))
    policy = bands.select("factor", "lower_bound", "upper_bound", "score")
    scored = policy_join(stacked, policy, _band_match, "inner").select(*APP_KEYS, stacked["factor"], "score")
    per_app = scored.groupBy(*APP_KEYS).agg(
        F.count("score").cast("int").alias("factors_scored"),
        F.avg(F.col("score").cast("double")).alias("average_risk_score"),
    )
    return (
        factors.select(*APP_KEYS)
        .join(per_app, APP_KEYS, "left")
        .select(*APP_KEYS, F.coalesce("factors_scored", F.lit(0)).alias("factors_scored"), "average_risk_score")
    )


def _tier_match(rows: DataFrame, tiers: DataFrame) -> Column:
    score = rows["average_risk_score"]
    return (
        score.isNotNull()
        & (tiers["min_score"].isNull() | (tiers["min_score"] <= score))
        & (tiers["max_score"].isNull() | (score < tiers["max_score"]))
    )


def assign_tier(scores: DataFrame, tiers: DataFrame) -> DataFrame:
    """The risk tier whose score range holds each application's average score, NULL when none."""
    policy = tiers.select("risk_tier", "min_score", "max_score")
    joined = policy_join(scores.select(*APP_KEYS, "average_risk_score"), policy, _tier_match, "left")
    return joined.select(*APP_KEYS, "average_risk_score", "risk_tier")


def assign_line(tiered: DataFrame, metrics: DataFrame, tiers: DataFrame) -> DataFrame:
    """Debt capacity, used and remaining capacity, guardrail and credit limit from the tier's terms.

    The average risk score is carried through when ``tiered`` has it.
    """
    terms = tiers.select(F.col("risk_tier").alias("_tier"), "capacity_pct", "guardrail", "approval_step")
    base = tiered.join(metrics.select(*APP_KEYS, "estimated_annual_revenue", "existing_debt_payments_consideration"), APP_KEYS, "left")
    joined = policy_join(base, terms, lambda r, t: r["risk_tier"] == t["_tier"], "left")
    has_tier = F.col("risk_tier").isNotNull() & F.col("_tier").isNotNull()
    capacity = F.col("capacity_pct") * F.col("estimated_annual_revenue")
    used = F.col("existing_debt_payments_consideration").cast("double")
    remaining = F.when((capacity - used) > 0, capacity - used).when((capacity - used).isNotNull(), F.lit(0.0))
    guard = F.col("guardrail")
    limit = F.when(remaining <= guard, remaining).when(remaining.isNotNull() & guard.isNotNull(), guard)
    carried = [c for c in ("average_risk_score",) if c in tiered.columns]
    return joined.select(
        *APP_KEYS, *carried, "risk_tier",
        F.when(has_tier, capacity).alias("debt_maximum_capacity"),
        F.when(has_tier, used).alias("debt_used"),
        F.when(has_tier, remaining).alias("debt_remaining_capacity"),
        F.when(has_tier, guard).alias("debt_guardrail"),
        F.when(has_tier, limit).alias("credit_limit"),
        F.when(has_tier, F.col("approval_step")).alias("approval_step"),
    )


def round_toward_zero(value: Column, step: Column) -> Column:
    """``sign(x) * floor(|x| / step) * step``; NULL when either is NULL or the step is 0."""
    return F.when(step.isNotNull() & (step != 0) & value.isNotNull(),
                  F.signum(value) * F.floor(F.abs(value) / step) * step)


def approval_amounts(lines: DataFrame) -> DataFrame:
    """The credit limit rounded toward zero to the tier's approval step."""
    return lines.select(*APP_KEYS, "credit_limit",
                        round_toward_zero(F.col("credit_limit"), F.col("approval_step")).alias("credit_approval_amount"))


def _lesser(a: Column, b: Column) -> Column:
    """The smaller of two values, NULL when either is NULL (``least`` would skip the NULL)."""
    return F.when(a <= b, a).when(a.isNotNull() & b.isNotNull(), b)


def cash_advance_offers(lines: DataFrame, metrics: DataFrame, tiers: DataFrame) -> DataFrame:
    """Card and capital cash-advance offers per application (our own starting formulas).

    ``lines`` is the output of :func:`assign_line`. From the tier's terms:

    * card offer: the average daily revenue is the average weekly revenue over
      7 days; ``daily_withdrawal`` takes ``card_advance_pct`` of it; the most
      the card advance can reach is what those withdrawals collect over the
      tier's ``length_weeks``; the approval is that maximum, capped by the
      credit limit and rounded toward zero to the approval step.
    * capital offer: the advance the same withdrawals repay over the term at
      the tier's ``capital_factor``; the MCA approval is capped by the credit
      limit, the Capital+ approval only by the remaining debt capacity.

    Applications without a tier keep their revenue figures and get NULL offers.
    """
    terms = tiers.select(F.col("risk_tier").alias("_tier"), "card_advance_pct", "capital_factor",
                         "length_weeks", "repayment_frequency")
    base = lines.join(metrics.select(*APP_KEYS, "average_weekly_revenue"), APP_KEYS, "left")
    joined = policy_join(base, terms, lambda r, t: r["risk_tier"] == t["_tier"], "left")
    step = F.col("approval_step")
    weekly = F.col("average_weekly_revenue")
    daily_revenue = weekly / F.lit(7.0)
    withdrawal = daily_revenue * F.col("card_advance_pct")
    term_days = F.col("length_weeks").cast("double") * F.lit(7.0)
    card_max = withdrawal * term_days
    capital_max = F.try_divide(card_max, F.col("capital_factor"))
    return joined.select(
        *APP_KEYS, "risk_tier",
        weekly.alias("average_weekly_revenue"),
        daily_revenue.alias("average_calculated_daily_revenue"),
        withdrawal.alias("daily_withdrawal"),
        card_max.alias("card_max_approval_amount"),
        round_toward_zero(_lesser(card_max, F.col("credit_limit")), step).alias("card_approval_amount"),
        F.col("length_weeks").alias("length_multiplier_in_weeks"),
        "repayment_frequency",
        capital_max.alias("capital_max_approval_amount"),
        round_toward_zero(_lesser(capital_max, F.col("credit_limit")), step).alias("capital_mca_approval_amount"),
        round_toward_zero(_lesser(capital_max, F.col("debt_remaining_capacity")), step).alias("capital_approval_amount"),
    )


def score_applications(metrics: DataFrame, bands: DataFrame, tiers: DataFrame) -> DataFrame:
    """Risk score, tier, credit line and approval per application.

    The metrics (one row per application) are read by several branches, so
    they are checkpointed once into the session's shared checkpoint folder;
    the stages then run as one chain of joins against the broadcast policy.
    """
    from tallyline.config import checkpoint_root

    checkpoint_root(metrics.sparkSession)
    metrics = metrics.checkpoint()
    tiered = assign_tier(score_factors(risk_factors(metrics), bands), tiers)
    lines = assign_line(tiered, metrics, tiers)
    return lines.select(
        *APP_KEYS, "average_risk_score", "risk_tier", "debt_maximum_capacity", "debt_used",
        "debt_remaining_capacity", "debt_guardrail", "credit_limit",
        round_toward_zero(F.col("credit_limit"), F.col("approval_step")).alias("credit_approval_amount"),
    )


# ---- the decision-service edge ------------------------------------------------

def _json_number(c: str) -> Column:
    col = F.col(c)
    if c in ("credit_card_payments", "credit_card_recent_90d", "credit_card_91_to_180d", "existing_debt_payments_consideration"):
        return col
    return F.nanvl(col.cast("double"), F.lit(None).cast("double"))


def decision_requests(metrics: DataFrame, years_in_business: str = "More than 5 years",
                      execution_mode: str = "sync") -> DataFrame:
    """One request document per metrics row: data, metadata.entity_id and control.execution_mode.

    Every key is present; NULL and NaN are written as JSON null.
    """
    data = F.struct(
        F.col("request_id"), F.col("email"),
        *[_json_number(c).alias(c) for c in REQUEST_METRICS],
        F.lit(years_in_business).alias("years_in_business"),
    )
    doc = F.struct(
        data.alias("data"),
        F.struct(F.col("request_id").alias("entity_id")).alias("metadata"),
        F.struct(F.lit(execution_mode).alias("execution_mode")).alias("control"),
    )
    return metrics.select("request_id", "email", F.to_json(doc, {"ignoreNullFields": "false"}).alias("request_json"))


DECISION_COLUMNS = [name for name, _ in DECISION_FIELDS]


def final_decisions(responses: DataFrame) -> DataFrame:
    """Each entity's final landed response: the latest non-202 one (ties: highest response_id), else the earliest 202."""
    row = F.struct("response_id", "http_status", "received_at", "body")
    final = responses.groupBy("entity_id").agg(
        F.max_by(row, F.when(F.col("http_status") != 202, F.struct("received_at", "response_id"))).alias("_done"),
        F.min_by(row, F.when(F.col("http_status") == 202, F.struct("received_at", "response_id"))).alias("_wait"),
    )
    return final.select("entity_id", F.coalesce("_done", "_wait").alias("_r")).select("entity_id", "_r.*")


def flatten_decisions(responses: DataFrame) -> DataFrame:
    """The final response per entity with its ``data`` fields as columns and a has_data flag."""
    final = final_decisions(responses)
    data = F.from_json("body", "data map<string,string>").getField("data")
    cols = []
    for name, kind in DECISION_FIELDS:
        value = F.col("_data")[name]
        cols.append((value if kind.__name__ == "StringType" else value.try_cast("double")).alias(name))
    return final.withColumn("_data", data).select(
        "entity_id", "http_status", F.col("_data").isNotNull().alias("has_data"), *cols, "received_at",
    )


def combine_results(metrics: DataFrame, decisions: DataFrame) -> DataFrame:
    """Decision fields beside the metrics (left join on request_id); the metrics win name clashes."""
    extra = [c for c in DECISION_COLUMNS if c not in metrics.columns]
    d = decisions.select(F.col("entity_id").alias("_entity"), "http_status", "has_data", *extra)
    return metrics.join(d, metrics["request_id"] == d["_entity"], "left").select(
        *[metrics[c] for c in metrics.columns], "http_status", "has_data", *extra
    )


def advance_status(ledger: DataFrame, decisions: DataFrame) -> DataFrame:
    """Moves each ledger application on by its final decision response.

    COMPLETED rows and rows without a response keep their status; otherwise a
    response with data gives SCORED, a 202 gives SENT and anything else FAILED.
    updated_at takes the response's received_at when the status changes.
    """
    d = decisions.select(F.col("entity_id").alias("_entity"), F.col("http_status").alias("_http"),
                         F.col("has_data").alias("_has_data"), F.col("received_at").alias("_received"))
    joined = ledger.join(d, ledger["request_id"] == d["_entity"], "left")
    new_status = (
        F.when((F.col("status") == "COMPLETED") | F.col("_entity").isNull(), F.col("status"))
        .when(F.col("_has_data"), F.lit("SCORED"))
        .when(F.col("_http") == 202, F.lit("SENT"))
        .otherwise(F.lit("FAILED"))
    )
    return joined.withColumn("_new", new_status).select(
        "email", "request_id", F.col("_new").alias("status"),
        F.when(F.col("_new") != F.col("status"), F.col("_received").cast("timestamp_ntz"))
        .otherwise(F.col("updated_at").cast("timestamp_ntz")).alias("updated_at"),
    )


def policy_backtest(scored: DataFrame, decisions: DataFrame) -> DataFrame:
    """How the tiers and limits of a policy compare with the decisions received: one row per pair of tiers.

    ``scored`` comes from :func:`score_applications` under the policy to be
    tried, ``decisions`` from :func:`flatten_decisions`. Applications without a
    decision that has data are left out. No tier is a value of its own. Limits
    are added up as decimals, so a total does not depend on their order.
    """
    total = lambda limit: F.sum(F.col(limit).cast("decimal(32, 6)")).cast("double")
    received = decisions.where("has_data").select("entity_id", F.col("risk_tier").alias("decided_tier"), F.col("credit_limit").alias("decided_limit"))
    compared = scored.join(received, F.col("request_id") == F.col("entity_id"))
    return compared.groupBy(F.col("risk_tier").alias("policy_tier"), "decided_tier").agg(
        F.count("*").alias("applications"), total("credit_limit").alias("policy_limit_total"), total("decided_limit").alias("decided_limit_total"))


# ---- the decision report ------------------------------------------------------

def _readable(name: str, kind: type) -> Column:
    """A decision field as text: shares of something in percent, other numbers with thousands separators, each with two decimals."""
    value = F.col(name)
    if kind.__name__ == "StringType":
        return value
    if name.endswith(("_ratio", "_qoq")) or "_to_" in name:
        return F.concat(F.format_number(value * 100, 2), F.lit("%"))
    return F.format_number(value, 2)


def decision_report(decisions: DataFrame, bands: DataFrame) -> DataFrame:
    """The fields of every decision with data, made readable: entity_id, position, label, value, score, band.

    A risk factor also has the score that the policy gives its value and the
    band of values that the score stands for, so that a reviewer sees how near
    the value is to another score. Absent fields have no value.
    """
    entries = [F.struct(F.lit(k).alias("position"), F.lit(name.replace("_", " ")).alias("label"), _readable(name, kind).alias("value"),
                        F.lit(name if name in RISK_FACTORS else None).cast("string").alias("factor"),
                        (F.col(name) if name in RISK_FACTORS else F.lit(None)).cast("double").alias("number"))
               for k, (name, kind) in enumerate(DECISION_FIELDS, 1)]
    fields = decisions.where("has_data").select("entity_id", F.inline(F.array(*entries)))
    low, high = F.col("lower_bound"), F.col("upper_bound")
    band = F.concat(F.coalesce(F.format_number(low, 2), F.lit("any")), F.lit(" to "), F.coalesce(F.format_number(high, 2), F.lit("any")))
    policy = bands.select(F.col("factor").alias("of"), low, high, "score", band.alias("band"))

    def within(rows: DataFrame, policy: DataFrame) -> Column:
        number = rows["number"]
        return ((rows["factor"] == policy["of"]) & (policy["lower_bound"].isNull() | (policy["lower_bound"] <= number))
                & (policy["upper_bound"].isNull() | (number < policy["upper_bound"])) & number.isNotNull())

    return policy_join(fields, policy, within, "left").select("entity_id", "position", "label", "value", "score", "band")
