"""Balances that do not follow from the transactions, against a plain line-by-line check. All statements are made up."""

import csv
import io
import random
from decimal import Decimal, InvalidOperation

from tallyline.operators.balance_audit import audit_balances

COLUMNS = "file_name string, content string"


def number(text):
    try:
        return Decimal((text or "").strip(" ").replace(",", ""))
    except InvalidOperation:
        return None


def plain_audit(content):
    """Follows the lines in both orders, one by one."""
    records = [r for r in csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline="")) if r]
    lines = [dict(zip([h.lower() for h in records[0]], r)) for r in records[1:]] if records else []
    results = []
    for order in (range(len(lines)), reversed(range(len(lines)))):
        expected, gaps, checked = None, {}, 0
        for i in order:
            get = lambda name: number(lines[i].get(name)) or Decimal(0)
            if expected is not None:
                expected += get("deposits") + get("credit") + get("amount") - get("withdrawals") - get("debit")
            stated = number(lines[i].get("balance"))
            if stated is not None:
                checked += expected is not None
                if expected is not None and stated != expected:
                    gaps[i + 1] = abs(stated - expected)
                expected = stated
        results.append((len(lines), checked, len(gaps), float(max(gaps.values(), default=0)), min(gaps, default=None)))
    newest = results[1][2] < results[0][2]
    n, *others = results[newest]
    return (n, newest, *others)


def statement(rng):
    header = rng.choice(["Date,Withdrawals,Deposits,Balance", "date,debit,credit,balance", "Date,Amount,Balance"])
    balance, lines = Decimal(rng.randrange(10**6)) / 100, []
    for _ in range(rng.randrange(12)):
        out, back = (Decimal(rng.randrange(10**5)) / 100 for _ in range(2))
        balance += back - out
        stated = rng.choice(["", "N/A", f"{balance + 1}"]) if rng.random() < 0.2 else f"{balance:,}"
        amounts = [f"{back - out}"] if "Amount" in header else [f"{out:,}", f" {back} "]
        lines.append(",".join(f'"{v}"' for v in ["2024-01-01", *amounts, stated]))
    if rng.random() < 0.5:
        lines.reverse()
    return "\n".join([header, *lines])


def test_audit_equals_a_line_by_line_check(spark):
    rng = random.Random(3)
    files = [(f"{k}.csv", statement(rng)) for k in range(150)] + [("empty", ""), ("bom", "\ufeffDate,Balance\r\n2024-01-01,5\r\n2024-01-02,5\r\n")]
    found = {r.file_name: tuple(r)[1:] for r in audit_balances(spark.createDataFrame(files, COLUMNS)).collect()}
    assert found == {name: plain_audit(content) for name, content in files}
    assert any(r[1] for r in found.values()) and any(r[3] for r in found.values())


def test_one_altered_line_is_named(spark):
    text = "Date,Withdrawals,Deposits,Balance\n2024-01-01,,10,110\n2024-01-02,20,,90\n2024-01-03,5,,95\n2024-01-04,5,,90\n"
    (row,) = audit_balances(spark.createDataFrame([("a", text)], COLUMNS)).collect()
    assert tuple(row) == ("a", 4, False, 3, 1, 10.0, 3)
