"""Golden records against a plain search. All account records are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import random

from ledgerloom.plans.integration import GOLDEN_ATTRIBUTES, account_entities, golden_records
from ledgerloom.session import new_run_dir

CRM = "crm_row_id long, account_ref string, full_name string, email string, phone string, segment string, country string, updated_at timestamp_ntz"
WEB = "signup_id long, account_ref string, first_name string, last_name string, email string, phone string, country_code string, created_at timestamp_ntz"
CODES = [("country", "germany", "DE"), ("country", "de", "DE"), ("segment", "ret", "RETAIL")]


def partner_line(number: int, partner_id: int | None, account: str | None, email: str | None, name: str = "Pat") -> tuple:
    record = {"partner_id": partner_id, "account_ref": account, "name": name, "contact": {"email": email}, "country": "de", "balance": 1, "signup": "2024-01-01"}
    return ("partner_2024-05-01.jsonl", number, json.dumps({k: v for k, v in record.items() if v is not None}))


def frames(spark, crm, web, lines):
    return (spark.createDataFrame(crm, CRM), spark.createDataFrame(web, WEB),
            spark.createDataFrame(lines, "file_name string, line_no int, payload string"))


def test_each_attribute_is_the_best_of_all_members(spark):
    pick = random.Random(7)
    some = lambda *values: pick.choice(values)
    when = lambda: some(None, *(dt.datetime(2024, 1, d) for d in (1, 2, 3)))
    person = lambda: (lambda n: (f"AC-{n}", f"p{n}@x.test"))(pick.randrange(12))
    crm, web = [], []
    for i in range(80):
        account, email = person()
        crm.append((i, some(account, account.lower(), f" {account}"), some("Ann  Lee", "ann lee", " ", "N/A", "Bo"), some(email, email.upper(), None),
                    some(None, " 1", "2 ", "unknown"), some("ret", "Ret ", "x", None, "n/a"), some("Germany", "de", "??", "", None), when()))
        account, email = person()
        web.append((i, some(account, None), some("Ann", "Zoe"), some(None, "Lee"), some(email, f" {email}"), some(None, "3"), some("DE", "de", None), when()))
    sources = frames(spark, [*crm, crm[0]], web, [])
    codes = spark.createDataFrame([(i, *c) for i, c in enumerate(CODES)], "map_id int, domain string, raw_value string, canonical_value string")
    entity = {(r.source, r.source_id): (r.entity_source, r.entity_id, r.entity_size) for r in account_entities(*sources).collect()}

    def coded(domain: str, value: str | None) -> str | None:
        return next((c for d, raw, c in CODES if d == domain and value and raw == value.strip().lower()), value and value.strip())

    records = [("crm", i, t, " ".join(n.split()), m, a, p, coded("country", c), coded("segment", s)) for i, a, n, m, p, s, c, t in crm]
    records += [("web", i, t, f"{f} {s}" if s else f, m, a, p, coded("country", c), None) for i, a, f, s, m, p, c, t in web]
    expected: dict = {}
    for source, number, time, name, email, account, phone, country, segment in records:
        values = (name, email and email.strip().lower(), account and account.strip().upper(), phone and phone.strip(), country, segment)
        best = expected.setdefault(entity[source, number], {"sources": set()})
        best["sources"].add(source)
        for attribute, value in zip(GOLDEN_ATTRIBUTES, values):
            if value and value.lower() not in ("n/a", "unknown"):
                order = (time is None, -time.timestamp() if time else 0, source, value)
                best[attribute] = min(order, best.get(attribute, order))
    found = golden_records(*sources, codes, new_run_dir(spark, "golden-test")).collect()
    assert {(r.entity_source, r.entity_id, r.entity_size): (r.n_sources, *(r[a] for a in GOLDEN_ATTRIBUTES)) for r in found} == {
        key: (len(best["sources"]), *(best[a][-1] if a in best else None for a in GOLDEN_ATTRIBUTES)) for key, best in expected.items()}
    assert len(found) == len(expected) > 3


def test_partner_records_without_an_id_link_but_are_no_members(spark):
    web = [(i, None, "A", "B", email, None, None, None) for i, email in ((1, "a@x.test"), (2, None), (3, "c@x.test"))]
    web[1] = (2, "AC-2", *web[1][2:])
    lines = [partner_line(1, None, "AC-2", "a@x.test"), partner_line(2, None, "AC-9", "z@x.test"), partner_line(3, 5, None, "c@x.test")]
    found = account_entities(*frames(spark, [], web, lines)).collect()
    assert sorted((r.source, r.source_id, r.entity_id, r.entity_size) for r in found) == [
        ("partner", 5, 3, 2), ("web", 1, 1, 2), ("web", 2, 1, 2), ("web", 3, 3, 2)]
