"""Licence detection with an ordered list of signature rules.

A text is reduced to lower-case words with single spaces, so line breaks and punctuation
inside a notice do not matter. A rule runs only on texts that hold its keyword. Rules come in
order of priority: a detection that lies inside one of a higher or equal priority is
dropped, so "gnu lesser general public license version 3" is not also reported as the GPL.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import as_bytes, letter_words, map_batches

#: Phrases that are always counted, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Label: (keyword that any mention holds, how the licence is named, how its identifier reads).
_VERSION = r"(?: version| v)? ?"
FAMILIES = {
    "agpl-3.0": ("affero", rf"(?:gnu )?affero general public license{_VERSION}(?:3|3 0)?", r"agpl 3 0(?: only| or later)?"),
    "lgpl-3.0": ("lesser", rf"(?:gnu )?lesser general public license{_VERSION}3(?: 0)?", r"lgpl 3 0(?: only| or later)?"),
    "lgpl-2.1": ("lesser", rf"(?:gnu )?lesser general public license{_VERSION}2 1", r"lgpl 2 1(?: only| or later)?"),
    "gpl-3.0": ("general", rf"(?:gnu )?general public license{_VERSION}3(?: 0)?", r"gpl 3 0(?: only| or later)?"),
    "gpl-2.0": ("general", rf"(?:gnu )?general public license{_VERSION}2(?: 0)?", r"gpl 2 0(?: only| or later)?"),
    "gfdl-1.3": ("documentation", rf"(?:gnu )?free documentation license(?:{_VERSION}1 [123])?", r"gfdl 1 [123](?: only| or later)?"),
    "apache-2.0": ("apache", rf"apache (?:software )?license{_VERSION}2(?: 0)?", r"apache 2 0"),
    "apache-1.1": ("apache", rf"apache (?:software )?license{_VERSION}1 1", r"apache 1 1"),
    "mit-0": ("attribution", r"mit no attribution(?: license)?", r"mit 0"),
    "mit": ("mit", r"(?:mit|expat) license", r"mit"),
    "bsd-2-clause": ("bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: license)?", r"bsd 2 clause"),
    "bsd-3-clause": ("bsd", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)(?: license)?", r"bsd 3 clause"),
    "bsd-4-clause": ("bsd", r"(?:bsd 4 clause|4 clause bsd|original bsd)(?: license)?", r"bsd 4 clause"),
    "0bsd": ("bsd", r"(?:zero clause bsd|bsd zero clause)(?: license)?", r"0bsd"),
    "isc": ("isc", r"isc license", r"isc"),
    "zlib": ("zlib", r"zlib(?: libpng)? license", r"zlib"),
    "mpl-2.0": ("mozilla", rf"mozilla public license{_VERSION}2(?: 0)?", r"mpl 2 0"),
    "mpl-1.1": ("mozilla", rf"mozilla public license{_VERSION}1 1", r"mpl 1 1"),
    "epl-2.0": ("eclipse", rf"eclipse public license{_VERSION}2(?: 0)?", r"epl 2 0"),
    "epl-1.0": ("eclipse", rf"eclipse public license{_VERSION}1(?: 0)?", r"epl 1 0"),
    "cddl-1.0": ("distribution", rf"common development and distribution license(?:{_VERSION}1(?: 0)?)?", r"cddl 1 0"),
    "cpl-1.0": ("common", rf"common public license(?:{_VERSION}1(?: 0)?)?", r"cpl 1 0"),
    "eupl-1.2": ("union", rf"european union public licen[cs]e(?:{_VERSION}1 2)?", r"eupl 1 2"),
    "artistic-2.0": ("artistic", rf"artistic license{_VERSION}2(?: 0)?", r"artistic 2 0"),
    "artistic-1.0": ("artistic", rf"artistic license(?:{_VERSION}1(?: 0)?)?", r"artistic 1 0"),
    "bsl-1.0": ("boost", rf"boost software license(?:{_VERSION}1(?: 0)?)?", r"bsl 1 0"),
    "busl-1.1": ("business", rf"business source license(?:{_VERSION}1 1)?", r"busl 1 1"),
    "ms-pl": ("microsoft", r"microsoft public license", r"ms pl"),
    "ms-rl": ("microsoft", r"microsoft reciprocal license", r"ms rl"),
    "unlicense": ("unlicense", r"(?:the )?unlicense", r"unlicense"),
    "wtfpl": ("wtfpl", r"wtfpl", r"wtfpl"),
    "psf-2.0": ("python", r"(?:python software foundation|psf) license(?: agreement)?", r"psf 2 0"),
    "postgresql": ("postgresql", r"postgresql license", r"postgresql"),
    "openssl": ("openssl", r"openssl license", r"openssl"),
    "ofl-1.1": ("font", rf"(?:sil )?open font license(?:{_VERSION}1 [01])?", r"ofl 1 [01]"),
    "odbl-1.0": ("database", rf"open database license(?:{_VERSION}1(?: 0)?)?", r"odbl 1 0"),
    "odc-by-1.0": ("commons", rf"open data commons attribution license(?:{_VERSION}1(?: 0)?)?", r"odc by 1 0"),
    "pddl-1.0": ("dedication", r"public domain dedication and license", r"pddl 1 0"),
    "cc0-1.0": ("cc0", r"cc0(?: 1 0)?(?: universal)?", r"cc0 1 0"),
    "cc-by-nc-nd": ("nd", r"cc by nc nd(?: [1-4] [05])?", r"cc by nc nd [1-4] [05]"),
    "cc-by-nc-sa": ("sa", r"cc by nc sa(?: [1-4] [05])?", r"cc by nc sa [1-4] [05]"),
    "cc-by-nc": ("nc", r"cc by nc(?: [1-4] [05])?", r"cc by nc [1-4] [05]"),
    "cc-by-nd": ("nd", r"cc by nd(?: [1-4] [05])?", r"cc by nd [1-4] [05]"),
    "cc-by-sa": ("sa", r"cc by sa(?: [1-4] [05])?", r"cc by sa [1-4] [05]"),
}

# How a licence is given, most telling first: (words before, words after, confidence).
# "name" and "id" stand for the two ways of writing it.
WORDINGS = (
    ("id", r"spdx license identifier ", "", 1.0),
    ("name", r"(?:licen[cs]ed|released|distributed|available|published|provided) (?:\w+ )?under (?:the )?(?:terms of )?(?:the )?", "", 0.95),
    ("id", r"(?:licen[cs]ed|released|distributed|available|published|provided) (?:\w+ )?under (?:the )?", "", 0.95),
    ("name", r"(?:subject to|governed by|covered by) (?:the )?(?:terms of )?(?:the )?", "", 0.9),
    ("id", r"licen[cs]e ", "", 0.8),
    ("name", "", "", 0.6),
)

# Notices that name no licence, or whose text is better known than their name.
NOTICES = (
    ("mit", "permission", r"permission is hereby granted free of charge to any person obtaining a copy", 0.95),
    ("isc", "permission", r"permission to use copy modify and or distribute this software for any purpose", 0.9),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification", 0.9),
    ("public-domain", "domain", r"(?:released|placed|dedicated) (?:in|in to|into|to) the public domain", 0.8),
    ("cc-by", "attribution", r"creative commons attribution(?: [1-4] [05])?(?: international| unported)?(?: license)?", 0.8),
    ("no-redistribution", "redistribution", r"(?:redistribution|reproduction) (?:is )?(?:strictly )?(?:prohibited|forbidden)", 0.8),
    ("proprietary", "proprietary", r"proprietary and confidential|confidential and proprietary", 0.8),
    ("copyright", "copyright", r"copyright (?:c )?(?:19|20)\d\d", 0.3),
)


@dataclass(frozen=True)
class Rule:
    """A signature: its priority is its place in the list."""

    label: str
    keyword: bytes
    pattern: re.Pattern
    confidence: float


def signature_rules() -> list[Rule]:
    """All rules in order of priority: each wording for every licence, then the notices."""
    rules = []
    for form, before, after, confidence in WORDINGS:
        for label, (keyword, name, identifier) in FAMILIES.items():
            if form == "id":
                keyword = re.match(r"\w+", identifier)[0]
            body = before + (identifier if form == "id" else name) + after
            rules.append(Rule(label, keyword.encode(), re.compile(rb"(?<= )(?:%s)(?= )" % body.encode()), confidence))
    rules += [Rule(label, keyword.encode(), re.compile(rb"(?<= )(?:%s)(?= )" % body.encode()), confidence)
              for label, keyword, body, confidence in NOTICES]
    return rules


def detect(joined: bytes, words: set[bytes], rules: list[Rule]) -> list[tuple[int, int, str, float]]:
    """Detections (start, end, label, confidence) in words joined by and put between spaces."""
    found: list[tuple[int, int, str, float]] = []
    for rule in rules:
        if rule.keyword not in words:
            continue
        for m in rule.pattern.finditer(joined):
            if not any(a <= m.start() and m.end() <= b for a, b, _, _ in found):
                found.append((m.start(), m.end(), rule.label, rule.confidence))
    return sorted(found)


COLUMNS = {
    "n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long", "base_labels": "string",
    "labels": "string", "score": "double", "spans": "array<long>", "span_labels": "array<string>",
}


def scan_licenses(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Add licence detections to every row of ``docs``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover the places of
    ``BASE_PHRASES`` (word positions from 0). ``labels`` adds those of the signature rules;
    ``spans`` has the first word of each of their detections and the one after its last, and
    ``span_labels`` its label. ``score`` is the probability that the text is under a stated
    licence, taking the detections as independent. A missing or empty text has no words and
    no labels. Columns of ``docs`` with the name of a result are replaced.
    """
    source = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in COLUMNS])

    def start():
        rules = signature_rules()
        hints = frozenset(r.keyword for r in rules)
        base = [(re.compile(rb"(?<= )%s(?= )" % p.encode()), p.split()[0].encode(), label)
                for p, label in BASE_PHRASES.items()]

        def one(raw: bytes) -> tuple:
            words = letter_words(raw)
            present = set(words)
            plain = [b for b in base if b[1] in present]
            if not plain and hints.isdisjoint(present):
                return len(words), 0, None, None, "", "", 0.0, [], []
            joined = b" " + b" ".join(words) + b" "
            hits = sorted((joined.count(b" ", 0, m.start()) - 1, label)
                          for pattern, _, label in plain for m in pattern.finditer(joined))
            found = detect(joined, present, rules)
            doubt = 1.0
            for _, _, _, confidence in found:
                doubt *= 1 - confidence
            spans = [joined.count(b" ", 0, at) - (k == 0) for a, b, _, _ in found for k, at in enumerate((a, b))]
            labels = {x for _, x in hits}
            return (len(words), len(hits), hits[0][0] if hits else None, hits[-1][0] if hits else None,
                    ",".join(sorted(labels)), ",".join(sorted(labels | {x[2] for x in found})),
                    1 - doubt, spans, [x[2] for x in found])

        def step(batch: pa.RecordBatch) -> dict:
            rows = [one(t) for t in as_bytes(batch.column(text))]
            return dict(zip(COLUMNS, map(list, zip(*rows)))) if rows else {c: [] for c in COLUMNS}
        return step

    return map_batches(source, start, COLUMNS, source.columns)
