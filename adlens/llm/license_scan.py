"""Licence texts found by looking up digests of canonical texts.

A text and a known licence are both reduced to a canonical form: words in lower case and one spelling, without
punctuation, line breaks and copyright statements.  Equal canonical texts have equal digests, so a hash join
finds them whatever the number of documents or licences.  The whole text is looked up, and so is each line,
since a notice often fills a line of a larger text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.license_texts import LICENSES
from adlens.operators.lookup import broadcast_lookup

#: What a spelling starts with, the spellings, and the one that stands for them, all without punctuation.
SPELLINGS = [
    ("licenc", r"licenc(e[ds]?)\b", r"licens\1"),
    ("sub licen", r"\bsub licen", "sublicen"),
    ("http", r"\bhttp\b", "https"),
    ("non infring", r"\bnon infring", "noninfring"),
    ("ersion", r"\bversion (\d+) 0\b", r"version \1"),
    ("v", r"\bv(\d+)( 0)?\b", r"version \1"),
    ("organis", r"\borganis", "organiz"),
    ("favour", r"\bfavour", "favor"),
]
#: How the text that follows a copyright statement in the same paragraph begins.
AFTER_STATEMENT = ["everyone is permitted", "permission is", "permission to use", "redistribution and use", "licensed under", "this program", "this library", "this file", "this work", "released under", "gnomovision comes"]
#: Words after "copyright" at the start of a paragraph that speak of copyright in general.
NO_HOLDER = ["also", "and", "holders?", "in", "interests?", "is", "law", "laws", "licen[cs]e[ds]?", "notices?", "of", "or", "owners?", "protection", "statements?"]
STATEMENT_WORDS = 60  # the longest statement; longer ones are text

_SPELLINGS = [(start, re.compile(pattern), word) for start, pattern, word in SPELLINGS]
_NO_WORD = re.compile(r"[\W_]+")
_MARK = rf"(?:(?:\bc )?\bcopyright (?:c\b|\d\d|yyyy\b|year\b|by\b)|\bc [12]\d|^copyright (?!(?:{'|'.join(NO_HOLDER)})\b))"
_STATEMENT = re.compile(rf"{_MARK}\S*+(?: \S++){{0,{STATEMENT_WORDS}}}?(?=$| (?:{'|'.join(AFTER_STATEMENT)})\b)", re.MULTILINE)


def plain(line: str) -> str:
    """The words of a line in lower case, joined by one space."""
    return _NO_WORD.sub(" ", line.lower().replace("&", " and ").replace("©", " c ")).strip()


def canonical(paragraphs: str) -> str:
    """Plain paragraphs, one on each line, as one text in one spelling and without copyright statements.

    A statement runs from its mark ("copyright", "(c)" or both, with a year or holder) to the end of its paragraph
    or to words that are known to follow one, so it doesn't matter where lines break.
    """
    if any(mark in paragraphs for mark in ("copyright", "c 1", "c 2")):
        paragraphs = _STATEMENT.sub("", paragraphs)
    text = " ".join(paragraphs.split())
    for start, pattern, word in _SPELLINGS:
        if start in text:
            text = pattern.sub(word, text)
    return text


def digests(texts: DataFrame, key: str) -> DataFrame:
    """Digests of each whole text (line 0) and of its lines (from 1), those without words left out.

    `texts` has the columns `key` and text.  A text of one line has a digest as a whole only.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, numbers, found = [], [], []
            for i, text in enumerate(batch["text"].to_pylist()):
                lines = [plain(x) for x in (text or "").split("\n")]
                whole = "\n".join(" ".join(part) for filled, part in groupby(lines, bool) if filled)
                for number, line in enumerate([whole, *(lines if len(lines) > 1 else [])]):
                    if line and (line := canonical(line)):
                        rows.append(i)
                        numbers.append(number)
                        found.append(sha256(line.encode("utf-8", "surrogatepass")).hexdigest())
            yield pa.record_batch([batch[key].take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()), pa.array(found, pa.string())], names=[key, "line", "digest"])

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(key, "text").mapInArrow(run, f"`{key}` {kind}, line int, digest string")


def known_licenses(spark: SparkSession) -> DataFrame:
    """The licences and notices that the library knows: license and text."""
    return spark.createDataFrame(LICENSES, "license string, text string")


def find_licenses(documents: DataFrame, licenses: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licences that make up a whole text or a whole line of one.

    `licenses` has the columns license and text.  Returns one row for each match: id, license, line (from 1;
    0 for the whole text) and digest.  NULL and empty texts match nothing.  Repeated rows each give their
    matches; a licence listed twice matches once.
    """
    known = digests(licenses, "license").where("line = 0").select("license", "digest").distinct()
    found = broadcast_lookup(digests(documents.select(doc_id, F.col(text).alias("text")), doc_id), known, ["digest"])
    return found.select(doc_id, "license", "line", "digest")
