"""Find license statements in documents with an ordered set of signature rules.

Texts are reduced to their words first, so that a rule need not care for punctuation or line breaks. A rule
runs only on texts that hold its keyword. Where detections overlap, one that lies within a detection of
higher priority (or within a longer one of the same) is dropped, so that a grant under one license is not
reported again as a mention of its shorter name. The plain phrases asked for by name are always kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from courtside.llm import arrays

#: Phrases that are always reported, with their labels and keywords.
PHRASES = {"under the mit license": ("mit", "mit"), "apache license version 2": ("apache-2", "apache"),
           "cc by nc": ("cc-by-nc", "cc")}

#: Label, keyword (part of one word), and the name as it is written in words (a regular expression).
NAMES = [
    ("mit", "mit", r"(?:mit|mit x11|mit style)"),
    ("mit", "expat", r"expat"),
    ("apache-2", "apache", r"apache(?: software)?(?: licen[cs]e)?(?: version| v)? ?2(?: 0)?"),
    ("apache-1.1", "apache", r"apache(?: software)?(?: licen[cs]e)?(?: version| v)? ?1 1"),
    ("gpl-2", "general", r"(?:gnu )?general public licen[cs]e(?: gpl)?(?: version| v)? ?2(?: 0)?"),
    ("gpl-3", "general", r"(?:gnu )?general public licen[cs]e(?: gpl)?(?: version| v)? ?3(?: 0)?"),
    ("gpl", "general", r"(?:gnu )?general public"),
    ("gpl-2", "gpl", r"(?:gnu )?gpl ?(?:version |v )?v?2(?: 0)?"),
    ("gpl-3", "gpl", r"(?:gnu )?gpl ?(?:version |v )?v?3(?: 0)?"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public licen[cs]e(?: version| v)? ?2 1"),
    ("lgpl-3", "lesser", r"(?:gnu )?lesser general public licen[cs]e(?: version| v)? ?3(?: 0)?"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl(?: ?v?[23](?: [01])?)?"),
    ("agpl-3", "affero", r"(?:gnu )?affero general public(?: licen[cs]e(?: version| v)? ?3(?: 0)?)?"),
    ("agpl-3", "agpl", r"(?:gnu )?agpl(?: ?v?3(?: 0)?)?"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation"),
    ("bsd-2", "bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd|two clause bsd|freebsd)"),
    ("bsd-3", "bsd", r"(?:new bsd|modified bsd|bsd 3 clause|3 clause bsd|three clause bsd)"),
    ("bsd-4", "bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd)"),
    ("bsd", "bsd", r"bsd(?: style)?"),
    ("isc", "isc", r"isc"),
    ("mpl-1.1", "mozilla", r"mozilla public(?: licen[cs]e)?(?: mpl)?(?: version| v)? ?1 1"),
    ("mpl-2", "mozilla", r"mozilla public(?: licen[cs]e)?(?: mpl)?(?: version| v)? ?2(?: 0)?"),
    ("mpl-2", "mpl", r"mpl ?v?2(?: 0)?"),
    ("epl", "eclipse", r"eclipse public(?: licen[cs]e)?(?: version| v)?(?: ?[12] 0)?"),
    ("cddl", "distribution", r"common development and distribution"),
    ("eupl", "european", r"european union public"),
    ("eupl", "eupl", r"eupl(?: ?v?1 [012])?"),
    ("artistic", "artistic", r"(?:perl )?artistic(?: licen[cs]e 2(?: 0)?)?"),
    ("boost", "boost", r"boost(?: software)?"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("odbl", "database", r"open (?:data commons open )?database"),
    ("odbl", "odbl", r"odbl"),
    ("python", "python", r"python software foundation"),
    ("postgresql", "postgresql", r"postgresql"),
    ("ofl", "font", r"(?:sil )?open font"),
    ("cc0", "cc0", r"(?:creative commons )?cc0(?: 1 0)?"),
    *((f"cc-{code.replace(' ', '-')}", keyword, f"{brand} {form}(?: [1-4] [05])?(?: international| unported)?")
      for code, long in {"by": "attribution", "by sa": "attribution share ?alike", "by nd": "attribution no ?derivs?",
                         "by nc": "attribution non ?commercial", "by nc sa": "attribution non ?commercial share ?alike",
                         "by nc nd": "attribution non ?commercial no ?deriv(?:ative)?s?"}.items()
      for keyword, brand, form in (("cc", "cc", code), ("commons", "creative commons", long))),
]

#: Priority (lower wins), confidence, and the wording around a name.
STATEMENTS = [
    (1, 1.0, r"(?:licen[cs]ed|released|distributed|published|available|provided|shared|offered)(?: [^ ]+){0,3}?"
             r" (?:under|with) (?:the |a |an )?(?:terms (?:and conditions )?of )?(?:the |a )?NAME(?: licen[cs]e)?"),
    (2, 1.0, r"spdx licen[cs]e identifier NAME"),
    (3, 0.9, r"(?:under|subject to|governed by) (?:the |a )?(?:terms of (?:the )?)?NAME(?: licen[cs]e)?"),
    (4, 0.7, r"NAME(?: public)? licen[cs]es?(?: agreement| terms)?"),
    (5, 0.6, r"licen[cs]es? (?:is )?(?:the )?NAME"),
]

#: Statements without a license name: label, keyword, confidence, wording.
OTHERS = [
    ("all-rights-reserved", "reserved", 0.8, r"all rights reserved"),
    ("public-domain", "public", 0.8, r"(?:in|into|to) the public domain"),
    ("proprietary", "proprietary", 0.6, r"proprietary and confidential"),
    ("permission-notice", "permission", 0.8, r"permission is hereby granted free of charge"),
    ("redistribution-notice", "redistribution", 0.8, r"redistribution and use in source and binary forms"),
]

_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+").findall


class Rule(NamedTuple):
    priority: int
    label: str
    keyword: bytes
    confidence: float
    find: object
    always: bool


def _rules() -> list[Rule]:
    def rule(priority: int, label: str, keyword: str, confidence: float, wording: str, always: bool = False) -> Rule:
        return Rule(priority, label, keyword.encode(), confidence,
                    re.compile(f" (?:{wording})(?= )".encode()).finditer, always)

    out = [rule(0, label, keyword, 1.0, phrase, True) for phrase, (label, keyword) in PHRASES.items()]
    out += [rule(priority, label, keyword, confidence, wording.replace("NAME", name))
            for priority, confidence, wording in STATEMENTS for label, keyword, name in NAMES]
    return out + [rule(6, label, keyword, confidence, wording) for label, keyword, confidence, wording in OTHERS]


RULES = _rules()
KEYWORDS = sorted({rule.keyword for rule in RULES})


def detect(text: str | None) -> list[tuple[str, int, int, float, bool]]:
    """License statements of a text: label, first word, word after the last, confidence, and whether a plain phrase."""
    raw = (text or "").encode().lower()
    present = {keyword for keyword in KEYWORDS if keyword in raw}
    if not present:
        return []
    line = b" " + b" ".join(_WORDS(raw)) + b" "
    found = []
    for rule in RULES:
        if rule.keyword in present:
            at = word = 0
            for match in rule.find(line):
                word += line.count(b" ", at, match.start())
                at = match.start()
                found.append((word, word + match.group().count(b" "), rule))
    found.sort(key=lambda x: (x[2].priority, x[0] - x[1], x[0], x[2].label))
    kept, reach = [], {}
    for start, end, rule in found:
        if rule.always or reach.get(start, 0) < end:
            kept.append((rule.label, start, end, rule.confidence, rule.always))
            # How far kept detections reach that cover a word: what starts there and ends no later lies within one.
            reach |= {word: end for word in range(start, end) if reach.get(word, 0) < end}
    return sorted(kept, key=lambda x: (x[1], x[2], x[0]))


def license_statements(docs: DataFrame, text: str = "text", name: str = "statements", words: str = "n_words",
                       drop: tuple[str, ...] = ()) -> DataFrame:
    """Add the number of words of ``text`` and its license statements; leave out the columns ``drop``.

    Statements are an array of ``label``, ``start`` and ``end`` (words from 0, end exclusive), ``confidence``
    and ``phrase`` (one of the plain ``PHRASES``), in text order. Null and empty texts have none. Columns
    already named like the new ones are replaced; repeated rows stay.
    """
    kept = [c for c in docs.columns if c not in (name, words)]
    source = docs.select(*[docs[f"`{c}`"] for c in kept])
    passed, at = [i for i, c in enumerate(kept) if c not in drop], kept.index(text)
    statement = T.StructType([T.StructField("label", T.StringType()), T.StructField("start", T.LongType()),
                              T.StructField("end", T.LongType()), T.StructField("confidence", T.DoubleType()),
                              T.StructField("phrase", T.BooleanType())])
    schema = T.StructType([*(source.schema[i] for i in passed), T.StructField(words, T.LongType()),
                           T.StructField(name, T.ArrayType(statement))])
    arrow = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                ("confidence", pa.float64()), ("phrase", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.utf8(batch.column(at))
            counts = [np.diff(np.searchsorted(arrays.spans(data[offsets[a]:offsets[b]], part)[0], part))
                      for a, b in arrays.blocks(offsets) for part in [offsets[a:b + 1] - offsets[a]]]
            rows = [[dict(zip(statement.names, s, strict=True)) for s in detect(t.as_py())] for t in batch.column(at)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in passed), pa.array(np.concatenate([np.zeros(0, np.int64), *counts])),
                 pa.array(rows, arrow)], names=schema.names)

    return source.mapInArrow(run, schema)
