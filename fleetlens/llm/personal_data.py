"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Kinds, in the order in which they are reported:

* ``email``, ``ip`` (four parts of at most 255), ``card`` (13 to 19 digits that
  pass the Luhn check) and ``phone`` (``+`` and 9 to 15 digits): always reported;
* ``iban`` (a country's code, check digits and as many characters as it uses, which pass the mod-97
  check) and ``national_id`` (``ddd-dd-dddd``): reported when their score reaches
  ``MIN_SCORE``.

Every pattern runs in time proportional to the text: quantifiers are possessive
where giving characters back can't help, and the search for addresses starts
from each ``@``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.batches import map_columns
from fleetlens.sources.tables import scan_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id")

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
NATIONAL_ID = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

# What a confirmed pattern is worth by itself, and words before it that speak for or against it.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "national_id": 0.4}
SPEAKS_FOR = {
    "email": r"mail|contact|write|reach", "ip": r"\bip\b|address|host|login|client",
    "card": r"card|credit|debit|visa|payment|pay", "phone": r"phone|call|tel|mobile|fax|contact",
    "iban": r"iban|bank|account|transfer", "national_id": r"ssn|social|security|national|tax",
}
SPEAKS_AGAINST = r"version|order|invoice|ticket|serial|part no|isbn|example|sample|test"
CONTEXT = 40
CONTEXT_WORTH = 0.2
MIN_SCORE = 0.5

#: Length of an account number, by its country's code.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27, "BR": 29, "BY": 28, "CH": 21,
    "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FK": 18, "FO": 18,
    "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HN": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23,
    "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "LY": 25, "MC": 27,
    "MD": 24, "ME": 22, "MK": 19, "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28, "NL": 18, "NO": 15, "OM": 23, "PK": 24, "PL": 28,
    "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "RU": 33, "SA": 24, "SC": 31, "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27,
    "SO": 23, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20, "YE": 30,
}

_FOR = {k: re.compile(v, re.I) for k, v in SPEAKS_FOR.items()}
_AGAINST = re.compile(SPEAKS_AGAINST, re.I)


def passes_luhn(digits: str) -> bool:
    """Luhn check of a string of ASCII digits."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """Length and mod-97 check of an account number without spaces."""
    return IBAN_LENGTHS.get(iban[:2]) == len(iban) and int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def find_emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses that don't overlap, from one ``@`` to the next."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_CHARS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append((start, free))
        at = text.find("@", free)
    return found


def _digits(s: str) -> str:
    return re.sub("[^0-9]", "", s)


def _ibans(text: str) -> list[tuple[int, int]]:
    """Account numbers; words that follow after a space are left out if the check fails with them.

    The search goes on after the number, or from the next word if there was none, as another may start there.
    """
    found, at = [], 0
    while m := IBAN.search(text, at):
        end = m.end()
        at = text.find(" ", m.start(), end) + 1 or end
        while end - m.start() >= 15:
            if passes_mod97(text[m.start():end].replace(" ", "")):
                # A code before a number may pass along with it by chance; the number then passes alone too.
                later = (i + 1 for i in range(m.start(), end) if text[i] == " " and IBAN.fullmatch(text, i + 1, end))
                start = max((i for i in later if passes_mod97(text[i:end].replace(" ", ""))), default=m.start())
                found.append((start, end))
                at = end
                break
            end = text.rfind(" ", m.start(), end)
    return found


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """All spans of ``text`` as (kind, start, end, score), by kind and start; the end is exclusive."""
    found = [("email", a, b) for a, b in find_emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    found += [("iban", a, b) for a, b in _ibans(text)]
    found += [("national_id", *m.span()) for m in NATIONAL_ID.finditer(text)]
    scored = []
    for kind, start, end in found:
        near = text[max(0, start - CONTEXT):start]
        score = SCORES[kind] + CONTEXT_WORTH * (bool(_FOR[kind].search(near)) - bool(_AGAINST.search(near)))
        score = min(1.0, max(0.0, score))
        if kind in BASE_KINDS or score >= MIN_SCORE:
            scored.append((kind, start, end, round(score, 3)))
    return scored


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found``, an array of (kind, start, end, score, value), for every document.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Positions count code
    points and the end is exclusive.  Null and empty texts have an empty array,
    repeated rows each have their own, and an empty table gives an empty result.
    """
    def make():
        def apply(ids, texts):
            return {"doc_id": ids, "found": [
                [{"kind": k, "start": a, "end": b, "score": s, "value": t[a:b]} for k, a, b, s in find_spans(t)]
                for t in (t or "" for t in texts)]}
        return apply
    return map_columns(docs.select("doc_id", "text"), make,
                       "doc_id long, found array<struct<kind:string,start:long,end:long,score:double,value:string>>")


def personal_data_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the number of spans of each base kind, their digest, and all spans as text."""
    found = personal_data(scan_table(spark, base_dir, "documents"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in KINDS]
    return found.select("doc_id", *counts[:len(BASE_KINDS)], F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
                        joined("found").alias("spans"), *counts[len(BASE_KINDS):])
