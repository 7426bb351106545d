"""Applications linked to borrowers, against joining sets one by one. All people and accounts are made up."""

import random

from tallyline.operators.borrowers import connected_borrowers, linked_groups

SCORED = "email string, request_id string, credit_limit double"
USED = "email string, request_id string, login_id string, account_number string"
ACCOUNTS = "entry_no bigint, holder_email string, account_number string"


def joined_sets(things):
    """Merges sets of shared values until none overlap."""
    sets = []
    for values in things:
        touching = [s for s in sets if s & values]
        sets = [s for s in sets if not s & values] + [values.union(*touching)]
    return sets


def plain_borrowers(scored, used, accounts):
    clean = lambda e: (e or "").strip(" ").lower()
    known = lambda *pairs: {(kind, v) for kind, v in pairs if (v or "").strip(" ")}
    values = {(e, r): known(("email", clean(e)), ("request", r)) | {("application", (e, r))} for e, r, _ in scored}
    for e, r, login, account in used:
        values[e, r] |= known(("login", login), ("account", account))
    sets = joined_sets([*values.values(), *[known(("email", clean(e)), ("account", a)) for _, e, a in accounts]])
    rows = set()
    for e, r, limit in scored:
        (own,) = [s for s in sets if ("application", (e, r)) in s]
        same = [row for row in scored if ("application", row[:2]) in own]
        limits = [row[2] for row in same if row[2] is not None]
        rows.add((e, r, min((clean(row[0]) for row in same if clean(row[0])), default=None), len(same), limit, sum(limits) if limits else None))
    return rows


def test_borrowers_equal_joined_sets(spark):
    rng = random.Random(8)
    pick = lambda kind, n: rng.choice([None, "", " ", *[f"{kind}{rng.randrange(n)}"] * 12])
    scored = [(rng.choice([f"P{k // 2}@x.test", f" p{k // 2}@X.test", ""]), f"r{k}" if k % 9 else "", rng.choice([None, float(k)])) for k in range(120)]
    scored = list({row[:2]: row for row in scored}.values())
    used = [(*row[:2], pick("l", 900), pick("a", 900)) for row in scored for _ in range(2)]
    accounts = [(k, rng.choice([None, f"p{rng.randrange(60)}@x.test ", f"p{rng.randrange(60)}@X.test"]), pick("a", 900)) for k in range(20)]
    found = connected_borrowers(spark.createDataFrame(scored, SCORED), spark.createDataFrame(used, USED), spark.createDataFrame(accounts, ACCOUNTS)).collect()
    wanted = plain_borrowers(scored, used, accounts)
    assert {tuple(r) for r in found} == wanted and len(found) == len(scored)
    assert len({row[3] for row in wanted}) > 2


def test_a_long_chain_is_one_group(spark):
    pairs = [(f"m{k}", f"s{k + d}") for k in range(300) for d in (0, 1)] + [("alone", "x")]
    found = {r.member: r.group for r in linked_groups(spark.createDataFrame(pairs, "member string, shared string")).collect()}
    assert len(found) == 301 and found.pop("alone") == "alone" and len(set(found.values())) == 1
