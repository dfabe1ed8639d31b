"""Finds licence notices and identifier tags in texts.

Texts become lower-case words (ASCII letters and digits, and everything beyond
ASCII). One Aho-Corasick automaton over known phrases and identifier tags finds every
place where their words stand one after another. What follows a tag such as
``SPDX-License-Identifier:`` is read as an expression with AND, OR, WITH and
brackets by the shunting-yard method and evaluated: its licences join the labels, and those that
hold whichever alternatives are chosen are ``required``. So ``mit and gpl`` requires both and
``mit or gpl`` neither, while both are labelled ``gpl,mit``.

``score`` says how sure the find is: 1 for a well-formed tag, less for phrases
(more places, more certainty), 0 for none. Null and empty texts have no words and no
labels. A tag with a malformed expression counts for the licences it names and requires none.
Repeated rows are scanned alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that every scan looks for, with their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further notices, with their labels.
MORE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
#: Words that announce a licence expression.
TAGS = ("spdx license identifier",)

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_TAG = re.compile(r"spdx-license-identifier[ \t]*:[ \t]*([^\r\n]*)")
_TOKEN = re.compile(r"[()]|[a-z0-9][a-z0-9.+:-]*")
_BINDING = {"or": 1, "and": 2, "with": 3}
_COLUMNS = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, required string"


def read_expression(text: str) -> tuple[list[str], set[str], bool]:
    """The licences that a lower-case expression names, those it requires, and whether it is well formed.

    Operators wait on a stack until one that binds less tightly, a closing bracket or
    the end comes. An exception behind WITH goes with every licence before it; text after a
    complete expression is ignored.
    """
    values: list[tuple[list[str], set[str]]] = []
    waiting: list[str] = []
    named: list[str] = []

    def apply(operator: str) -> bool:
        if operator == "(" or len(values) < 2:
            return False
        (right, right_required), (left, left_required) = values.pop(), values.pop()
        if operator == "with":
            if len(right) > 1:
                return False
            values.append(([f"{l} with {right[0]}" for l in left], {f"{l} with {right[0]}" for l in left_required}))
        else:
            # without a licence that either side needs, AND fails; OR fails only if both sides need it
            both = left_required | right_required if operator == "and" else left_required & right_required
            values.append((left + right, both))
        return True

    operand_next, sound = True, True
    for token in _TOKEN.findall(text):
        if token == "(":
            if not operand_next:
                break
            waiting.append(token)
        elif token == ")" or token in _BINDING:
            if operand_next:
                sound = False
                break
            binding = _BINDING.get(token, 0)
            while sound and waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= max(binding, 1):
                sound = apply(waiting.pop())
            if token == ")":
                if not waiting:
                    break
                waiting.pop()
            else:
                waiting.append(token)
                operand_next = True
        else:
            if not operand_next:
                break
            values.append(([token], {token}))
            named.append(token)
            operand_next = False
    sound = sound and not operand_next
    while sound and waiting:
        sound = apply(waiting.pop())
    return (*values[0], True) if sound and len(values) == 1 else (named, set(), False)


def _automaton(phrases: dict[str, str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {**phrases, **dict.fromkeys(TAGS, "")}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: str | None, automaton: ahocorasick.Automaton, more: dict[str, str]) -> tuple:
    """One text's row of results."""
    lowered = (text or "").encode("utf-8", "replace").lower().decode()
    words = _WORD.findall(lowered)
    line = f" {' '.join(words)} "
    base, labels, required, starts, tagged, notices = set(), set(), set(), [], False, 0
    counted, at = 0, 0  # words before position ``at``
    for end, phrase in automaton.iter(line):
        begin = end - len(phrase) - 1
        counted, at = counted + (line.count(" ", at, begin) if begin >= at else -line.count(" ", begin, at)), begin
        if phrase in BASE_PHRASES:
            starts.append(counted)
            base.add(BASE_PHRASES[phrase])
        elif phrase in TAGS:
            tagged = True
        else:
            notices += 1
            labels.add(more[phrase])
    score = 1 - 0.5 ** (1 + len(starts) + notices) if starts or notices else 0.0
    if tagged:
        for expression in _TAG.findall(lowered):
            licences, needed, sound = read_expression(expression)
            labels.update(licences)
            required |= needed
            score = 1.0 if sound else max(score, 0.5 if licences else 0.0)
    return (
        len(words), len(starts), min(starts, default=None), max(starts, default=None),
        ",".join(sorted(base)), ",".join(sorted(base | labels)), score, ",".join(sorted(required)),
    )


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", more_phrases: dict[str, str] = MORE_PHRASES) -> DataFrame:
    """Per document of ``docs(id, text)``: word count, places of the base phrases, labels and score."""

    @F.pandas_udf(_COLUMNS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = _automaton({**BASE_PHRASES, **more_phrases})
        for texts in batches:
            rows = pd.DataFrame([scan_text(t, automaton, more_phrases) for t in texts], columns=[c.split()[0] for c in _COLUMNS.split(", ")])
            yield rows.astype({"first_word": "Int64", "last_word": "Int64"})

    found: Column = scan(F.col("text"))
    return docs.select(F.col(id_column), found.alias("found")).select(id_column, "found.*")
