"""Statement files, the registry and statement responses, on made-up inputs."""

import csv
import io
import json

from pyspark.sql import functions as F
from tallyline.sources.responses import flatten_statement_responses, statement_reject_counts

# Made-up statement files: reordered headers, a BOM, CRLF endings, quoted commas and quotes, no final newline.
FILES = [
    ("a.csv", "Date,Description,Withdrawals,Deposits,Balance\n2024-01-02,Rent,100.00,,900.00\n2024-01-01,Pay,,\"1,000.00\",1000.00\n"),
    ("b.csv", "\ufeffDescription,Date,Deposits,Withdrawals,Balance,Category\r\n\"Memo \"\"x\"\", y\",2024-02-01,0.00,5,10,misc\r\n"),
    ("c.csv", "date,description,debit,credit,balance\n2024-03-01,lower case,7,,3"),
    ("d.csv", "Date,Description,Withdrawals,Deposits,Balance\n"),
]


def files_df(spark):
    return spark.createDataFrame(FILES, "file_name string, content string").withColumn("landed_at", F.current_timestamp())


def brute_force_lines(content):
    text = content.removeprefix("\ufeff")
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    return rows[0], rows[1:]


def responses(spark):
    ok = {"Login": {"Id": "L1"}, "RequestId": "R1", "Statements": [
        {"Id": "s1", "AccountId": "A1", "Transactions": [
            {"Date": "2024-01-01", "Description": "x", "Withdrawals": "", "Deposits": "5.00", "Amount": 5.0, "Type": "credit", "Balance": 12.5},
            {"Date": "2024-01-02", "Description": "y", "Withdrawals": "1.00", "Deposits": "", "Amount": -1.0, "Type": "debit", "Balance": "11.50"}]},
        {"Id": "s2", "AccountId": "A2", "Transactions": [{"Date": "2024-01-03", "Description": "z", "Amount": 2, "Type": "credit"}]}]}
    empty = {"Login": {"Id": "L1"}, "RequestId": "R2", "Statements": []}
    # Made-up failed and truncated bodies.
    rows = [(1, 200, json.dumps(ok)), (1, 200, json.dumps(ok)), (2, 200, json.dumps(empty)),
            (3, 200, json.dumps(ok)[:40]), (4, 500, "Internal Server Error"), (5, 404, '{"error": "Account not found"}')]
    return spark.createDataFrame(rows, "response_id long, status_code int, body string").withColumn("account_id", F.lit("A1"))


def test_flatten_responses(spark):
    flat = {(r["response_id"], r["statement_pos"], r["seq"]): r for r in flatten_statement_responses(responses(spark)).collect()}
    assert set(flat) == {(1, 1, 1), (1, 1, 2), (1, 2, 1)}
    assert flat[(1, 1, 1)]["balance"] == "12.50" and flat[(1, 1, 2)]["balance"] == "11.50"
    assert flat[(1, 2, 1)]["balance"] is None and flat[(1, 2, 1)]["account_id"] == "A2"
    assert flat[(1, 1, 2)]["amount"] == -1.0 and flat[(1, 1, 1)]["login_id"] == "L1"


def test_reject_counts(spark):
    got = {r["outcome"]: (r["responses"], r["repeats"]) for r in statement_reject_counts(responses(spark)).collect()}
    assert got == {"ok": (1, 1), "empty": (1, 0), "unreadable": (1, 0), "failed": (2, 0)}
