"""Applications that belong to one borrower, through whatever they share."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.config import stored
from tallyline.schemas import APP_KEYS


def linked_groups(pairs: DataFrame) -> DataFrame:
    """For pairs (member, shared) of strings: each member and one member that stands for all it is linked with.

    Members are linked if they share something, directly or through others.
    Each round draws a random order of the members, and every member joins the
    first of those that it shares something with. The groups so formed are the
    members of the next round, about half as many or fewer, so the rounds grow
    with the logarithm of the longest chain. What only one member has left
    links nothing more and is dropped.
    """
    pairs = stored(pairs.distinct(), "links")
    groups = stored(pairs.select("member", F.col("member").alias("group")).distinct(), "groups")
    for order in count():
        first = pairs.groupBy("shared").agg(F.min(F.struct(F.xxhash64("member", F.lit(order)), "member")).alias("first"), F.count("*").alias("n"))
        links = stored(pairs.join(stored(first.where("n > 1").drop("n"), "first-members"), "shared"), "links")
        if links.isEmpty():
            return groups
        joined = stored(links.groupBy("member").agg(F.min("first")["member"].alias("into")), "joined")
        pairs = stored(links.join(joined, "member").select(F.col("into").alias("member"), "shared").distinct(), "links")
        groups = stored(groups.join(joined.withColumnRenamed("member", "group"), "group", "left").select("member", F.coalesce("into", "group").alias("group")), "groups")


def _email(column: str) -> Column:
    return F.lower(F.trim(column))


def _pairs(rows: DataFrame, member: Column, **shared: Column) -> DataFrame:
    """A pair for each value that is not blank; its kind keeps equal values of other kinds apart."""
    kinds = [F.when(F.trim(value) != "", F.concat(F.lit(f"{kind}:"), value)) for kind, value in shared.items()]
    return rows.select(member.alias("member"), F.explode(F.array_compact(F.array(*kinds))).alias("shared"))


def connected_borrowers(scored: DataFrame, transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each scored application with its borrower, the borrower's number of applications and summed credit limits.

    Applications are linked by an email, request id, login or account number
    that they share, and by registry entries, which join a holder's email and
    an account number. Emails are compared in lower case without outer spaces,
    all else as it is; blank values link nothing. A borrower is named by the
    first email of its applications, or null if all are blank.
    """
    application = F.to_json(F.array(*APP_KEYS))
    used = transactions.select(*APP_KEYS, "login_id", "account_number").distinct().join(scored.select(*APP_KEYS), APP_KEYS, "left_semi")
    pairs = (_pairs(scored, application, email=_email("email"), request=F.col("request_id"))
             .unionByName(_pairs(used, application, login=F.col("login_id"), account=F.col("account_number")))
             .unionByName(_pairs(accounts, F.to_json(F.array("entry_no")), email=_email("holder_email"), account=F.col("account_number"))))
    own = scored.select(*APP_KEYS, "credit_limit", application.alias("member"))
    # An application without anything to share is a borrower by itself.
    placed = stored(own.join(linked_groups(pairs), "member", "left").withColumn("group", F.coalesce("group", "member")), "borrowers")
    totals = placed.groupBy("group").agg(
        F.min(F.when(_email("email") != "", _email("email"))).alias("borrower"), F.count("*").alias("applications"), F.sum("credit_limit").alias("borrower_credit_limit"))
    return placed.join(stored(totals, "borrower-totals"), "group").select(*APP_KEYS, "borrower", "applications", "credit_limit", "borrower_credit_limit")
