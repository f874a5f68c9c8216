"""Secrets in texts: assignments, access keys, hex runs and high-entropy strings.

Three kinds follow fixed patterns. The fourth, `entropy`, takes every run of 20
or more key characters, slides a window over it and measures the Shannon
entropy of the characters inside. Entering and leaving characters update the
counts, so a run costs time in proportion to its length. Hexadecimal runs hold
fewer distinct characters than other keys and have a lower threshold. Windows
over the threshold merge into one span. Only such a span is then held against the
allow-list: identifiers of known shape, placeholders and plain words are passed
over, but not a key that merely stands beside one.
"""

from __future__ import annotations

import re
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewatch.llm.spans import Span, count_kind, listed, of_kinds, span_column

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "entropy")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")

WINDOW = 20
#: Least entropy, in bits, of a window that counts as random, by character class.
THRESHOLDS = {"hex": 3.0, "key": 3.7}
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
_HEX_ONLY = re.compile(r"[0-9a-fA-F]+")
#: What is not a secret; a random stretch inside a match is passed over.
ALLOWED = (
    r"[0-9=_+/-]+",                                                  # numbers and rules
    r"(?<![0-9a-fA-F])[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}(?![0-9a-fA-F])",
    # integrity hashes, in hexadecimal or base64
    r"sha1-(?:[0-9a-fA-F]{40}|[A-Za-z0-9+/]{27}=?)(?![A-Za-z0-9])",
    r"sha256-(?:[0-9a-fA-F]{64}|[A-Za-z0-9+/]{43}=?)(?![A-Za-z0-9])",
    r"sha384-(?:[0-9a-fA-F]{96}|[A-Za-z0-9+/]{64})(?![A-Za-z0-9])",
    r"sha512-(?:[0-9a-fA-F]{128}|[A-Za-z0-9+/]{86}={0,2})(?![A-Za-z0-9])",
)
PLACEHOLDER = re.compile(r"example|placeholder|changeme|xxxx", re.IGNORECASE)
_WORD = r"(?:[A-Z]?[a-z]+|[A-Z]+)"
_WORDS_BESIDE = re.compile(rf"\A(?:{_WORD}[/=_+-]+)+|(?:[/=_+-]+{_WORD})+\Z")
_PARTS = re.compile(_WORD)

_PLOGP = [0.0, *(n * log2(n) for n in range(1, WINDOW + 1))]


def random_stretches(run: str, threshold: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Maximal stretches covered by windows of at least `threshold` bits a character."""
    counts: dict[str, int] = {}
    total = 0.0  # sum of n * log2(n) over the counts
    least = log2(window) - threshold
    out: list[tuple[int, int]] = []
    for i, new in enumerate(run):
        n = counts.get(new, 0)
        total += _PLOGP[n + 1] - _PLOGP[n]
        counts[new] = n + 1
        if i + 1 < window:
            continue
        start = i + 1 - window
        if total / window <= least + 1e-9:
            if out and start <= out[-1][1]:
                out[-1] = (out[-1][0], i + 1)
            else:
                out.append((start, i + 1))
        old = run[start]
        n = counts[old]
        total += _PLOGP[n - 1] - _PLOGP[n]
        counts[old] = n - 1
    return out


def is_wording(run: str) -> bool:
    """Whether a run without digits reads like words: with vowels, and capitals only where words start."""
    letters = sum(map(str.isalpha, run))
    if any(map(str.isdigit, run)):
        return False
    capitals = len(_PARTS.findall(run)) - len(re.findall("[A-Za-z]+", run))
    return 5 * capitals <= letters <= 5 * len(re.findall("[aeiouy]", run, re.IGNORECASE))


def is_placeholder(run: str, threshold: float) -> bool:
    """Whether a random run is made up for show, rather than a key beside such a word."""
    if not PLACEHOLDER.search(run):
        return False
    key = _WORDS_BESIDE.sub("", run)
    return bool(PLACEHOLDER.search(key)) or not random_stretches(key, threshold)


def find_secrets(text: str, allowed: list[re.Pattern]) -> list[Span]:
    """All spans of one text by start, then kind in the order of `KINDS`."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = [(a, b) for _, a, b in spans]
    for run in CANDIDATE.finditer(text):
        threshold = THRESHOLDS["hex" if _HEX_ONLY.fullmatch(run[0]) else "key"]
        stretches = random_stretches(run[0], threshold)
        passed = [m.span() for pattern in allowed for m in pattern.finditer(run[0])] if stretches else []
        for a, b in stretches:
            found = run[0][a:b]
            if (any(x <= a and b <= y for x, y in passed) or is_wording(found)
                    or is_placeholder(found, threshold)):
                continue
            a, b = a + run.start(), b + run.start()
            if not any(x <= a and b <= y for x, y in known):
                spans.append(("entropy", a, b))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Column of secret spans; null and empty texts have none.

    An `entropy` span lying inside a span of another kind is not repeated.
    """
    patterns = [re.compile(p) for p in allowed]
    return span_column(text, lambda value: find_secrets(value, patterns))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: counts of the pattern kinds, their digest, and all spans as text."""
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("found"))
    base = of_kinds(F.col("found"), PATTERN_KINDS)
    return found.select(
        "doc_id", *[count_kind(F.col("found"), k).alias(f"n_{k}") for k in PATTERN_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
