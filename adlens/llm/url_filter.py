"""Verdicts on web addresses: rules for known sites, and a weighted vocabulary for all others.

A rule names a host, which stands for its subdomains too, and the beginning of a path; the longest rule that
fits decides.  Addresses without a rule are searched for terms of adult, gambling, advertising and spam sites by
one Aho-Corasick automaton.  A term counts only where no letter touches it, so `bets` isn't found in
`alphabets`.  One strict term is enough to block an address; soft terms, which also occur in good addresses,
block it when several different ones come together.

Each address is judged on its own, in the partition where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRICT_TERMS = ("camgirls", "casino", "casinos", "cialis", "escorts", "gambling", "hentai", "milf", "porn", "porno", "sportsbook", "viagra", "warez", "xxx")
SOFT_TERMS = (
    "ad", "ads", "adult", "affiliate", "banner", "bet", "bets", "betting", "bingo", "bonus", "cams", "cheap", "click", "coupon", "crack", "dating", "deals", "farm",
    "free", "jackpot", "keygen", "loan", "loans", "lottery", "nude", "payday", "pharmacy", "pills", "poker", "popup", "promo", "replica", "sex", "slots", "spam",
    "spins", "sponsor", "torrent", "track", "tracker", "tracking", "win", "x",
)

_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
_VERDICTS = "host string, path string, rule string, verdict string, strict_terms int, soft_terms int"


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z in lower case, and path of an address; both are empty without `://`."""
    _, _, rest = (url or "").partition("://")
    address = rest.partition("#")[0].partition("?")[0]
    host, slash, path = address.partition("/")
    return host.translate(_LOWER), slash + path


class Rules:
    """Rules such as {"example.com/news/": "allow"}, found by host."""

    def __init__(self, rules: Mapping[str, str]) -> None:
        self.by_host: dict[str, list[tuple[str, str, str]]] = {}
        for rule, verdict in sorted(rules.items(), key=lambda r: (-len(r[0]), r[0])):
            host, slash, path = rule.partition("/")
            self.by_host.setdefault(host.lower(), []).append((slash + path, rule, verdict))
        self.labels = max((host.count(".") + 1 for host in self.by_host), default=0)

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule that fits, with its verdict; of equally long ones, that with the longest host."""
        labels = host.rsplit(".", self.labels)[-self.labels :] if self.labels else []
        best = None
        for first in range(len(labels)):
            for start, rule, verdict in self.by_host.get(".".join(labels[first:]), ()):
                if path.startswith(start):
                    best = best if best and len(best[0]) >= len(rule) else (rule, verdict)
                    break
        return best


class Vocabulary:
    """Strict and soft terms in one automaton."""

    def __init__(self, strict: Sequence[str], soft: Sequence[str]) -> None:
        self.automaton = ahocorasick.Automaton()
        for is_strict, terms in ((False, soft), (True, strict)):
            for term in terms:
                self.automaton.add_word(term, (term, is_strict))
        if len(self.automaton):
            self.automaton.make_automaton()

    def count(self, address: str) -> tuple[int, int]:
        """How many different strict and soft terms stand in an address without a letter on either side."""
        if not len(self.automaton):
            return 0, 0
        text, found = f" {address} ".lower(), set()
        for last, (term, is_strict) in self.automaton.iter(text):
            if not text[last + 1].isalpha() and not text[last - len(term)].isalpha():
                found.add((term, is_strict))
        strict = sum(is_strict for _, is_strict in found)
        return strict, len(found) - strict


def judge_urls(
    pages: DataFrame, rules: Mapping[str, str], strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS, soft_limit: int = 2, page_id: str = "page_id", url: str = "url"
) -> DataFrame:
    """One row for each page: its id, host, path, the rule that fits, the verdict, and the strict and soft terms found.

    Where no rule fits, `rule` is NULL and the verdict is `block` for one strict or `soft_limit` different soft
    terms in host and path, else `allow`.  Percent-encoded characters are decoded before the search.  Query and
    fragment are left out, as they often repeat what a visitor searched for.  A NULL url, and one without `://`,
    has an empty host and path and is allowed.  Repeated rows each get their verdict; an empty table gives none.
    """
    id_type = pages.schema[page_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, vocabulary = Rules(rules), Vocabulary(strict, soft)
        for batch in batches:
            rows = []
            for address in batch["url"].to_pylist():
                host, path = split_url(address)
                n_strict, n_soft = vocabulary.count(unquote(host + path))
                rule, verdict = known.find(host, path) or (None, "block" if n_strict or n_soft >= soft_limit else "allow")
                rows.append((host, path, rule, verdict, n_strict, n_soft))
            columns = zip(*rows, strict=True) if rows else [()] * 6
            types = [pa.string()] * 4 + [pa.int32()] * 2
            names = ["id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms"]
            yield pa.record_batch([batch["id"], *(pa.array(x, t) for x, t in zip(columns, types, strict=True))], names=names)

    judged = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url")).mapInArrow(run, f"id {id_type}, {_VERDICTS}")
    return judged.withColumnRenamed("id", page_id)
