"""Licence notices in texts, also when they are misspelt or broken over lines.

A notice with up to ``k`` errors still holds at least one of ``k + 1`` pieces of it
unchanged. These pieces are searched exactly, all at once; only around their places are
the ``regex`` library's bounded-error patterns run, which settle the edits and the span.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from radiolog.llm import words as W
from radiolog.llm.scratch import read_corpus_table

#: Labels and the phrases of whole words that stand for them.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
#: Labels and short notices that are searched with errors, one for each ten characters.
NOTICES = {
    "apache-2.0": "licensed under the apache license, version 2.0",
    "gpl-3.0": "licensed under the gnu general public license, version 3",
    "mit-notice": "released under the mit license",
    "mit-grant": "permission is hereby granted, free of charge, to any person obtaining a copy",
    "cc-by": "licensed under cc by 4.0",
    "cc-by-nc": "licensed under cc by-nc 4.0",
    "bsd": "redistribution and use in source and binary forms, with or without modification",
    "all-rights-reserved": "all rights reserved",
    "mpl-2.0": "subject to the terms of the mozilla public license, v. 2.0",
    "no-warranty": 'the software is provided "as is", without warranty of any kind',
}
SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, notices array<struct<label:string,start:int,end:int,edits:int>>"
)


def allowed_errors(notice: str) -> int:
    return len(notice) // 10


def pieces(notice: str) -> list[tuple[int, str]]:
    """The notice cut into one piece more than it may have errors, with their offsets."""
    k = allowed_errors(notice) + 1
    cuts = [len(notice) * i // k for i in range(k + 1)]
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:])]


@cache
def _searcher() -> tuple[ahocorasick.Automaton, dict[str, regex.Pattern]]:
    seeds: dict[str, list[tuple[str, int]]] = {}
    for label, notice in NOTICES.items():
        for at, piece in pieces(notice):
            seeds.setdefault(piece, []).append((label, at))
    automaton = ahocorasick.Automaton()
    for piece, uses in seeds.items():
        automaton.add_word(piece, (len(piece), uses))
    automaton.make_automaton()
    patterns = {x: regex.compile(f"(?b)(?:{regex.escape(n)}){{e<={allowed_errors(n)}}}") for x, n in NOTICES.items()}
    return automaton, patterns


def _plain(text: str) -> str:
    """A-Z in lower case and white space as blanks, position by position."""
    return text.translate(_PLAIN)


_PLAIN = {**{c: c + 32 for c in range(65, 91)}, **{c: 32 for c in (9, 10, 11, 12, 13)}}


def _matches(label: str, text: str, start: int, end: int) -> Iterator[regex.Match]:
    """Places of a notice in a part of ``text``: the best one, then those on both sides of it."""
    pattern, least = _searcher()[1][label], len(NOTICES[label]) - allowed_errors(NOTICES[label])
    areas = [(start, min(end, len(text)))]
    while areas:
        a, b = areas.pop()
        if b - a >= least and (m := pattern.search(text, a, b)):
            yield m
            areas += [(a, m.start()), (m.end(), b)]


def fuzzy_notices(text: str) -> list[tuple[str, int, int, int]]:
    """``(label, start, end, edits)`` of every notice in ``text``, in characters. Of
    overlapping notices those with the fewest edits for their length stay."""
    automaton, _ = _searcher()
    text = _plain(text)
    windows: dict[str, list[list[int]]] = {}
    for end, (length, uses) in automaton.iter(text):
        for label, at in uses:
            slack = allowed_errors(NOTICES[label])
            begin = end + 1 - length - at
            area = [max(0, begin - slack), begin + len(NOTICES[label]) + slack]
            known = windows.setdefault(label, [])
            if known and area[0] <= known[-1][1] and area[1] - known[-1][0] <= 4 * len(NOTICES[label]):
                known[-1][1] = max(known[-1][1], area[1])
            else:
                known.append(area)
    found = set()
    for label, areas in windows.items():
        for a, b in areas:
            for m in _matches(label, text, a, b):
                found.add((sum(m.fuzzy_counts) / len(NOTICES[label]), -len(NOTICES[label]), m.start(), m.end(), label, sum(m.fuzzy_counts)))
    kept: list[tuple[str, int, int, int]] = []
    taken: set[int] = set()
    for _, _, start, end, label, edits in sorted(found):
        if taken.isdisjoint(range(start, end)):
            taken.update(range(start, end))
            kept.append((label, start, end, edits))
    return sorted(kept, key=lambda x: x[1:])


def _phrase_places(hashes: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    """Word index of every place of the phrases, none of them reaching into the next row."""
    places = {}
    for label, phrase in PHRASES.items():
        data, offsets = W.text_bytes(pa.array([phrase]))
        wanted, _ = W.hashed_words(data, offsets, W.ALPHANUMERIC)
        at = np.flatnonzero(hashes[: max(0, len(hashes) - len(wanted) + 1)] == wanted[0])
        for i, h in enumerate(wanted):
            at = at[hashes[at + i] == h]
        row = np.searchsorted(first, at, side="right")
        places[label] = at[at + len(wanted) <= first[row]]
    return places


def licence_notices(documents: DataFrame) -> DataFrame:
    """Licence phrases and notices in ``documents`` (``doc_id``, ``text``).

    ``n_base`` counts the places of the exact phrases, ``first_word`` and ``last_word`` are
    the smallest and largest word they start at. ``notices`` are the notices found with
    errors, ``labels`` those of both, and ``score`` is 1 for an exact phrase or notice and
    smaller by the share of edits otherwise, 0 without any. Null texts count as empty;
    repeated rows are answered alike; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = W.text_bytes(batch.column(1))
            for a, b in W.blocks(data, offsets):
                hashes, first = W.hashed_words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], W.ALPHANUMERIC)
                exact: dict[int, list[tuple[int, str]]] = {}
                for label, places in _phrase_places(hashes, first).items():
                    for at, row in zip(places, np.searchsorted(first, places, side="right") - 1):
                        exact.setdefault(int(row), []).append((int(at - first[row]), label))
                rows = []
                for i, (doc_id, text) in enumerate(zip(batch.column(0).slice(a, b - a).to_pylist(), batch.column(1).slice(a, b - a).to_pylist())):
                    fuzzy, own = fuzzy_notices(text or ""), exact.get(i, [])
                    base = {label for _, label in own}
                    score = max([1.0 - e / len(NOTICES[x]) for x, _, _, e in fuzzy] + [1.0] * bool(own), default=0.0)
                    rows.append(
                        {
                            "doc_id": doc_id,
                            "n_words": int(first[i + 1] - first[i]),
                            "n_base": len(own),
                            "first_word": min(own)[0] if own else None,
                            "last_word": max(own)[0] if own else None,
                            "base_labels": ",".join(sorted(base)),
                            "labels": ",".join(sorted(base | {x[0] for x in fuzzy})),
                            "score": score,
                            "notices": [dict(zip(("label", "start", "end", "edits"), x)) for x in fuzzy],
                        }
                    )
                yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)

    return documents.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(run, SCHEMA)


_NOTICE = pa.struct([("label", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())])
_ARROW = pa.schema(
    [(c, pa.int64()) for c in ("doc_id", "n_words", "n_base", "first_word", "last_word")]
    + [("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("notices", pa.list_(_NOTICE))]
)


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in the documents of a data root."""
    return licence_notices(read_corpus_table(spark, root, "documents"))
