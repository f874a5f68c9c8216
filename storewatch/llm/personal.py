"""Personal data in texts, found by expanding around anchors.

An Aho-Corasick automaton passes over a text once and reports every anchor: at
signs, plus signs, digits, schemes and account cues. A small parser for each
kind then expands around the anchor, no further than the data can reach, and
validates what it found. Parsers never look back behind their last find, so
finds of a kind do not overlap and a text costs time in proportion to its length.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewatch.llm.spans import Span, count_kind, listed, of_kinds, span_column

PATTERN_KINDS = ("email", "ip", "card", "phone")
#: `login` is the name and password inside an address, `iban` a bank account.
KINDS = (*PATTERN_KINDS, "login", "iban")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+(?=@)")
_IBAN = re.compile(r"[:\x20]*([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})")


@cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, cues in {"@": "@", "+": "+", "digit": "0123456789", "scheme": ["://"],
                       "account": ["IBAN", "Iban", "iban"]}.items():
        for cue in cues:
            automaton.add_word(cue, kind)
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        n = int(digit) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _octet(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def _iban_end(account: str) -> int:
    """Length of the longest valid account number at the start of `account`; 0 if none."""
    for end in range(len(account), 14, -1):
        plain = account[:end].replace(" ", "")
        if account[end - 1] != " " and len(plain) >= 15 and int(
                "".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
            return end
    return 0


def find_personal(text: str) -> list[Span]:
    """All spans of one text, by kind in the order of `KINDS`, then start."""
    spans: list[Span] = []
    email_end = dotted_end = card_end = 0
    for at, anchor in _anchors().iter(text):
        if anchor == "digit":
            if at >= dotted_end:
                chain = _DOTTED.match(text, at)
                dotted_end, start = chain.end(), at
                parts = chain[0].split(".") if "." in chain[0] else []
                for i in range(0, len(parts) - 3, 4):
                    end = start + sum(map(len, parts[i:i + 4])) + 3
                    if all(map(_octet, parts[i:i + 4])):
                        spans.append(("ip", start, end))
                    start = end + 1
            if at >= card_end and (card := _CARD.match(text, at)):
                card_end = card.end()
                if card_end - at >= 16:
                    digits = card[0].replace(" ", "").replace("-", "")
                    if 16 <= len(digits) <= 19 and luhn(digits):
                        spans.append(("card", at, card_end))
        elif anchor == "@":
            start = at
            while start > email_end and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (domain := _DOMAIN.match(text, at + 1)):
                email_end = domain.end()
                spans.append(("email", start, email_end))
        elif anchor == "+":
            if (phone := _PHONE.match(text, at)) and 8 <= sum(c.isdigit() for c in phone[0]) <= 15:
                spans.append(("phone", *phone.span()))
        elif anchor == "scheme":
            if login := _LOGIN.match(text, at + 1):
                spans.append(("login", *login.span()))
        elif (account := _IBAN.match(text, at + 1)) and (size := _iban_end(account[1])):
            spans.append(("iban", account.start(1), account.start(1) + size))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def redact(text: str) -> str:
    """`text` with each find replaced by its kind in brackets; overlapping finds become one."""
    out, done = [], 0
    for kind, start, end in sorted(find_personal(text), key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def personal_spans(text: Column) -> Column:
    """Column of spans of personal data; null and empty texts have none."""
    return span_column(text, find_personal)


def redacted(text: Column) -> Column:
    """Column of texts without their personal data; null stays null."""

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([redact(t.as_py()) if t.is_valid else None for t in texts], pa.string())

    return clean(text)


def redact_documents(docs: DataFrame) -> DataFrame:
    """`docs`, all columns, with redacted texts; `n_chars`, if there, follows the new text."""
    docs = docs.withColumn("text", redacted(F.col("text")))
    if "n_chars" in docs.columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs


def personal_report(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: counts of the pattern kinds, their digest, and all spans as text."""
    found = docs.select("doc_id", personal_spans(F.col("text")).alias("found"))
    base = of_kinds(F.col("found"), PATTERN_KINDS)
    return found.select(
        "doc_id", *[count_kind(F.col("found"), k).alias(f"n_{k}") for k in PATTERN_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
