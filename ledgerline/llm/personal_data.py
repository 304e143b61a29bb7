"""Personal data in texts: patterns propose spans, validators confirm them,
context words adjust the score.

Each kind has a pattern, a validator and a base score. Card numbers must pass
the Luhn check and bank account numbers (IBAN) the mod-97 check; a confirmed
checksum counts for more than a mere pattern. Words that name the kind within
``CONTEXT_CHARS`` before a span raise its score. E-mail addresses, IP
addresses, cards of 16 to 19 digits, phone numbers with a country prefix and
valid IBANs are always reported, with their score. Shorter card numbers are too
often something else and are reported only from ``min_score`` on, which they
reach with a context word.

NULL and empty texts have no spans; repeated rows each get their own result.
Patterns are written so that their cost grows linearly with the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import map_texts

#: Kinds in the order of the report.
KINDS = ["email", "ip", "card", "phone", "iban", "short_card"]
ALWAYS = {"email", "ip", "card", "phone", "iban"}
SPANS = "array<struct<kind:string, start:int, end:int, score:double>>"

LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number's pattern can't start inside a run of digits: the previous match has taken the whole run.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN_START = re.compile(r"(?<![A-Z0-9])[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9])")
#: An IBAN by its number of letters and digits; what follows it after a space isn't part of it.
IBAN = {n: re.compile(rf"[A-Z0-9](?: ?[A-Z0-9]){{{n - 1}}}(?![A-Z0-9])") for n in range(15, 35)}
#: Letters and digits of an IBAN in each country.
IBAN_LENGTH = {entry[:2]: int(entry[2:]) for entry in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 "
    "ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 "
    "LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 "
    "PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 "
    "YE30").split()}

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
#: Words that name each kind, in the languages of the corpus.
CONTEXT = {
    "email": re.compile(r"mail|contact|kontakt|correo", re.I),
    "ip": re.compile(r"\bip\b|address|host|server|adresse", re.I),
    "card": re.compile(r"card|visa|karte|carte|tarjeta|credit", re.I),
    "phone": re.compile(r"phone|call|tel|mobile|fax|llam", re.I),
    "iban": re.compile(r"iban|bank|account|konto|compte|cuenta", re.I),
}
CONTEXT["short_card"] = CONTEXT["card"]
SCORE = {"email": 0.7, "ip": 0.5, "card": 0.7, "phone": 0.5, "iban": 0.7, "short_card": 0.4}


def luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    even = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (odd + even) % 10 == 0


def mod_97(iban: str) -> bool:
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of local part, @ and dotted domain, found from each @
    so that long runs without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Valid IBANs of their country's length; in other countries, the longest valid ones."""
    done = 0
    for start in IBAN_START.finditer(text):
        length = IBAN_LENGTH.get(start[0][:2])
        for n in [length] if length else sorted(IBAN, reverse=True):
            m = IBAN[n].match(text, start.start()) if start.start() >= done else None
            if m and mod_97(m[0].replace(" ", "")):
                done = m.end()
                yield m.span()
                break


def _numbers(text: str) -> Iterator[tuple[str, int, int]]:
    for m in IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            yield "ip", m.start(), m.end()
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield "card" if len(digits) >= 16 else "short_card", m.start(), m.end()
    for m in PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield "phone", m.start(), m.end()
    for span in _ibans(text):
        yield "iban", *span


def find_spans(text: str | None, min_score: float = 0.6) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) by kind, then start."""
    text = text or ""
    found = []
    for kind, start, end in [*(("email", *span) for span in _emails(text)), *_numbers(text)]:
        named = CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start)
        score = SCORE[kind] + (CONTEXT_BONUS if named else 0)
        if kind in ALWAYS or score >= min_score:
            found.append((kind, start, end, score))
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def scan_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       min_score: float = 0.6) -> DataFrame:
    """(id, spans) of every row; spans are ordered by kind, then start."""
    def scan(texts: list) -> dict:
        return {"spans": [[dict(zip(("kind", "start", "end", "score"), span)) for span in find_spans(text, min_score)]
                          for text in texts]}

    return map_texts(docs, id_col, F.col(text_col), f"spans {SPANS}", scan).withColumnRenamed("id", id_col)
