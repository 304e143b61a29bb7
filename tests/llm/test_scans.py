"""Spans in texts against plain regular expressions. All credentials and
personal data here are made up for the tests."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from ledgerline.llm import credentials, personal_data, spans

KEY = "AKIA" + "ABCDEFGH12345678"
SECRET = "q9Zx" * 10
TEXTS = [
    None, "", "nothing here", f"é password = hunter2hunter2 and {KEY}!", "TOKEN:abc secret=secret:abcdefghijklmnop",
    "deadbeefdeadbeefdead " * 3, f"user: maria\nkey {SECRET} at https://db.example.com/x", "see https://example.com now",
    "user: maria" + " " * 400 + "password=abcdefabcdefabc", "mail a.b@c.org, x@y, a@b.co_x@y.org or 10.0.0.255 and 1.2.3.256",
    "card 4111 1111 1111 1111, not 4111 1111 1111 1112; +49 (0)30 123456-7", "visa 378282246310005 or 378282246310005",
    "IBAN GB82 WEST 1234 5698 7654 32.", "1" * 5000 + ".1.1.1",
]


def base_credentials(text):
    found = []
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found += [(m.start(), 0, m.end(), "assign") for m in re.finditer(assign, text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


def test_strong_credentials_and_links(documents):
    docs = documents(list(enumerate(TEXTS)) + [(4, TEXTS[4])])
    found = credentials.scan_credentials(docs)
    rows = found.select("doc_id", spans.joined(spans.of_kinds(F.col("spans"), credentials.STRONG)).alias("s"), "spans").collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        assert [s for s in r.s.split(",") if s] == base_credentials(TEXTS[r.doc_id] or "")
    weak = {r.doc_id: {s.kind for s in r.spans} - set(credentials.STRONG) for r in rows}
    assert weak[6] == {"account", "opaque", "endpoint"}  # all three parts stand together
    assert weak[7] == set() and weak[8] == set()  # an address alone; parts too far apart
    assert credentials.scan_credentials(documents([])).count() == 0


def test_many_spans_are_placed_in_linear_time(documents):
    text = "é deadbeefdeadbeef password=abcdefabcdefabcd " * 40_000  # made up
    found = credentials.candidate_spans(documents([(1, text)]), "doc_id", "text").selectExpr("explode(spans) s").selectExpr(
        "s.kind", "count(*) over (partition by s.kind) n", "s.start", "s.end").filter("start >= 45 * 39999").collect()
    assert {(r.kind, r.n, r.start - 45 * 39999, r.end - 45 * 39999) for r in found} == {
        ("hex", 80_000, 2, 18), ("hex", 80_000, 28, 44), ("assign", 40_000, 19, 44)}


def test_links_span_the_gap_between_parts(documents):
    long = "q9Zx" * 300  # made up, like all secrets here
    texts = [f"{long} user: maria", f"user: maria {long}", f"{long}{' ' * 299} user: maria", f"{long}{' ' * 300} user: maria",
             f"user: maria{' ' * 301}{long}{' ' * 301}user: maria"]
    found = {r.doc_id: [s.kind for s in r.spans] for r in credentials.scan_credentials(documents(list(enumerate(texts)))).collect()}
    assert found == {0: ["opaque", "account"], 1: ["account", "opaque"], 2: ["opaque", "account"], 3: [], 4: []}


def base_personal(text):
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(len(p) < 4 and int(p) <= 255 for p in m[0].split("."))]
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found += [("card", m) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 16 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m))]
    found += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]
    return [(kind, m.start(), m.end()) for kind, m in found]


def test_personal_data(documents):
    rows = personal_data.scan_personal_data(documents(list(enumerate(TEXTS)))).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        base = [(s.kind, s.start, s.end) for s in r.spans if s.kind in personal_data.KINDS[:4]]
        assert base == base_personal(TEXTS[r.doc_id] or "")
    kinds = {r.doc_id: [s.kind for s in r.spans] for r in rows}
    assert kinds[12] == ["iban"] and kinds[11] == ["short_card", "short_card"]
    assert personal_data.luhn("4111111111111111") and not personal_data.mod_97("GB82WEST12345698765433")


def test_bank_accounts_before_other_words():
    iban, other = "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"
    for after in ("", " BIC WESTGB22", " The sum is due", " 2024 100", f" {other}", ", thanks"):
        text = f"Pay AB12 {iban}{after}"
        found = [text[start:end] for kind, start, end, _ in personal_data.find_spans(text) if kind == "iban"]
        assert found == [iban, other][:1 + (other in after)]
    assert not [s for s in personal_data.find_spans(f"{other}1 {iban}A") if s[0] == "iban"]
