"""URL filter by a weighted vocabulary: strict terms reject alone, soft terms in company."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One of these rejects a URL.
STRICT_TERMS = (
    "casino", "poker", "porn", "xxx", "viagra", "cialis", "escort", "jackpot", "slots",
    "gambling", "hentai", "camgirls", "payday", "warez", "phishing",
)
#: Several different ones of these reject a URL.
SOFT_TERMS = (
    "free", "win", "bet", "bets", "cheap", "pills", "ads", "track", "tracker", "click",
    "bonus", "loan", "loans", "sexy", "adult", "dating", "crack", "download", "torrent",
    "discount", "promo", "deal", "deals", "buy", "prize", "banner", "sponsor",
)


@lru_cache(maxsize=4)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for terms, kind in ((soft, "soft"), (strict, "strict")):
        for term in terms:
            if term:
                found.add_word(term.lower(), (term.lower(), kind))
    if len(found):
        found.make_automaton()
    return found


def count_terms(url: str | None, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[int, int]:
    """Different strict and soft terms of a URL that stand between non-letters."""
    automaton = _automaton(strict, soft)
    if not url or not len(automaton):
        return 0, 0
    text = unquote(url).lower()
    hits = {"strict": set(), "soft": set()}
    for last, (term, kind) in automaton.iter(text):
        first = last - len(term) + 1
        if not (first and text[first - 1].isalpha()) and not text[last + 1 : last + 2].isalpha():
            hits[kind].add(term)
    return len(hits["strict"]), len(hits["soft"])


def term_hits(url: Column, strict: tuple[str, ...], soft: tuple[str, ...]) -> Column:
    """Struct of ``strict`` and ``soft``: different vocabulary terms in ``url``."""

    @F.pandas_udf("strict int, soft int")
    def hits(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for urls in batches:
            yield pd.DataFrame([count_terms(u, strict, soft) for u in urls], columns=["strict", "soft"])

    return hits(url)


def judge_urls(
    pages: DataFrame,
    url: str = "url",
    rules: dict[str, str] | None = None,
    strict: tuple[str, ...] = STRICT_TERMS,
    soft: tuple[str, ...] = SOFT_TERMS,
    soft_limit: int = 2,
) -> DataFrame:
    """Verdict (``allow`` or ``block``) on every URL, with the host, path and rule it rests on.

    ``rules`` maps a host and path start such as ``example.com/en/`` to a verdict.
    A rule holds for its host and all subdomains; the longest that fits decides.
    Without a fitting rule a URL is blocked for one strict term or ``soft_limit``
    different soft terms. Null and malformed URLs have an empty host and path and
    are judged by their terms alone; null ones are allowed. Adds ``host``,
    ``path``, ``rule``, ``strict_terms``, ``soft_terms`` and ``verdict``,
    replacing columns of these names.
    """
    address = F.col(f"`{url}`")
    rest = F.when(F.instr(address, "://") > 0, F.expr(f"substr(`{url}`, instr(`{url}`, '://') + 3)"))
    rest = F.coalesce(rest, F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    host = F.translate(F.regexp_extract(rest, r"\A([^/?#]*)", 1), upper, lower)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    judged = pages.withColumns({"host": host, "path": path})
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, outcome in sorted((rules or {}).items(), key=lambda r: (len(r[0]), r[0])):
        name, _, start = text.partition("/")
        fits = (
            ((F.col("host") == name) | F.col("host").endswith(f".{name}"))
            & F.col("path").startswith(f"/{start}")
        )
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, outcome).otherwise(verdict)
    judged = judged.withColumn("_terms", term_hits(address, strict, soft))
    blocked = (F.col("_terms.strict") > 0) | (F.col("_terms.soft") >= soft_limit)
    return judged.withColumns(
        {
            "rule": rule,
            "strict_terms": F.col("_terms.strict"),
            "soft_terms": F.col("_terms.soft"),
            "verdict": F.coalesce(verdict, F.when(blocked, "block").otherwise("allow")),
        }
    ).drop("_terms")
