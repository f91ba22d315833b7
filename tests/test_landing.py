"""Partner line parsing against a brute-force parser built on Python's csv and json."""

from __future__ import annotations

import csv
import datetime as dt
import json
import re

from ledgerloom.functions.parse import is_json_object
from ledgerloom.sources.landing import CSV_HEADER, parse_records
from ledgerloom.session import table


def _date(s):
    if s is None:
        return True, None
    if not isinstance(s, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
        return False, None
    try:
        return True, dt.date.fromisoformat(s)
    except ValueError:
        return False, None


def brute_force(file_name: str, payload: str):
    """``None`` for skipped lines, ``"corrupt"`` or the parsed record tuple."""
    text = payload[:-1] if payload.endswith("\r") else payload
    fmt = "csv" if file_name.endswith(".csv") else "json"
    if text == "" or (fmt == "csv" and text == CSV_HEADER):
        return None
    if fmt == "csv":
        try:
            rows = list(csv.reader([text], strict=True))
        except csv.Error:
            return "corrupt"
        f = rows[0] if len(rows) == 1 else []
        if len(f) != 7:
            return "corrupt"
        f = [x if x != "" else None for x in f]
        if f[0] is not None and not re.fullmatch(r"[+-]?\d+", f[0]):
            return "corrupt"
        try:
            bal = None if f[5] is None else float(f[5])
        except ValueError:
            return "corrupt"
        ok, d = _date(f[6])
        if not ok:
            return "corrupt"
        return (None if f[0] is None else int(f[0]), f[1], f[2], f[3], f[4], bal, d)
    try:
        o = json.loads(text)
    except ValueError:
        return "corrupt"
    if not isinstance(o, dict):
        return "corrupt"
    pid, bal = o.get("partner_id"), o.get("balance")
    if pid is not None and (isinstance(pid, bool) or not isinstance(pid, int)):
        return "corrupt"
    if bal is not None and (isinstance(bal, bool) or not isinstance(bal, (int, float))):
        return "corrupt"
    ok, d = _date(o.get("signup"))
    if not ok:
        return "corrupt"
    contact = o.get("contact") if isinstance(o.get("contact"), dict) else {}
    return (pid, o.get("account_ref"), o.get("name"), contact.get("email"), o.get("country"),
            None if bal is None else float(bal), d)


def _compare(spark, lines_df):
    expected = {}
    for r in lines_df.collect():
        e = brute_force(r.file_name, r.payload)
        if e is not None:
            expected[(r.file_name, r.line_no)] = e
    got = {}
    for r in parse_records(lines_df).collect():
        got[(r.file_name, r.line_no)] = "corrupt" if r.corrupt_record is not None else (
            r.partner_id, r.account_ref, r.full_name, r.email, r.country, r.balance, r.signup_date)
    assert got == expected


def test_parse_matches_brute_force(spark, sf):
    _compare(spark, table(spark, sf, "landing_lines"))


def test_parse_odd_lines(spark):
    # Made-up partner lines covering the malformed shapes partner files arrive in.
    lines = [
        ("p_2024-01-01.csv", 1, CSV_HEADER),
        ("p_2024-01-01.csv", 2, '1,AC-0000000001,"Doe, Jane",jane@example.test,DE,12.50,2020-01-01\r'),
        ("p_2024-01-01.csv", 3, '2,,"He said ""hi""",x@example.test,FR,,'),
        ("p_2024-01-01.csv", 4, "3;AC-1;Semi;colons@example.test;DE;1;2020-01-01"),
        ("p_2024-01-01.csv", 5, '4,AC-2,"Unterminated,x@example.test,DE,1,2020-01-01'),
        ("p_2024-01-01.csv", 6, "5,AC-3,Too,many,fields,x,1,2020-01-01"),
        ("p_2024-01-01.csv", 7, "six,AC-4,Name,x@example.test,DE,1,2020-01-01"),
        ("p_2024-01-01.csv", 8, "7,AC-5,Name,x@example.test,DE,n/a,2020-01-01"),
        ("p_2024-01-01.csv", 9, "8,AC-6,Name,x@example.test,DE,1,2020-02-30"),
        ("p_2024-01-01.csv", 10, ""),
        ("p_2024-01-01.csv", 11, "\r"),
        ("p_2024-01-01.jsonl", 1, '{"partner_id": 9, "name": "N\\u00f6", "contact": {"email": "n@example.test"}, "balance": 3}'),
        ("p_2024-01-01.jsonl", 2, '[{"partner_id": 10}]'),
        ("p_2024-01-01.jsonl", 3, '{"partner_id": 11, "balance": "12.5"}'),
        ("p_2024-01-01.jsonl", 4, '{"partner_id": "12"}'),
        ("p_2024-01-01.jsonl", 5, '{"partner_id": 13, "name": "Trunc'),
        ("p_2024-01-01.jsonl", 6, '{"partner_id": 14, "extra": {"k": 1}, "signup": "2021-13-01"}'),
        ("p_2024-01-01.jsonl", 7, '{"partner_id": 15, "extra": {"k": 1}}'),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, payload string")
    _compare(spark, df)


def test_only_a_single_json_object_is_one(spark):
    texts = {'{"a":1}': True, ' {"a":1} ': True, '{}': True, '{"a":1},{"a":2}': False, '{"a":1},null': False, '{"a":1} {"a":2}': False,
             '[{"a":1}]': False, "{'a':1}": False, '{"a":1,"a":2}': False, "1": False, "": False}
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "t string").select("t", is_json_object("t").alias("ok")).collect()
    assert {r.t: r.ok for r in rows} == {**texts, None: False}
