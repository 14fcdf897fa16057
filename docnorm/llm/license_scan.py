"""Find licence notices through their rarest words.

Every template is a short passage of a public licence with a key phrase that must stand
there word for word.  How many documents use each licence word is counted over the whole
corpus.  In a file, only the words that are rarest for their template are looked up; each
place where one stands fixes where the template would have to begin.  The template's other
words are compared at the same relative positions, and a notice counts if its whole key
phrase is there.  Of Creative Commons licences, whose names begin alike, the longest counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docnorm.llm.corpus import table, text_batches, word_codes

#: Phrases whose places are counted one by one, with their labels.
BASE_PHRASES = [("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl")]

#: Label, key phrase, and the passage around it, as the licences print them (lower case, without punctuation).
TEMPLATES = [
    ("mit-text", "permission is hereby granted free of charge to any person obtaining a copy",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
     "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("apache-2.0", "apache license version 2 0", "licensed under the apache license version 2 0"),
    ("lgpl", "gnu lesser general public license", "under the terms of the gnu lesser general public license"),
    ("lgpl", "gnu library general public license", "under the terms of the gnu library general public license"),
    ("agpl", "gnu affero general public license", "under the terms of the gnu affero general public license"),
    ("mpl-2.0", "subject to the terms of the mozilla public license", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "creative commons attribution", "licensed under a creative commons attribution"),
    ("unlicense", "free and unencumbered software released into the public domain", "this is free and unencumbered software released into the public domain"),
    ("epl-1.0", "eclipse public license v 1 0", "terms of the eclipse public license v 1 0"),
    ("epl-2.0", "eclipse public license 2 0", "terms of the eclipse public license 2 0"),
    ("epl-2.0", "eclipse public license v 2 0", "terms of the eclipse public license v 2 0"),
    ("mit", "mit licence", "released under the mit licence"),
    ("apache", "apache licence", "licensed under the apache licence"),
    ("gpl", "gnu general public licence", "under the terms of the gnu general public licence"),
    ("cc0-1.0", "cc0 1 0", "dedicated to the public domain under cc0 1 0"),
    ("cc0-1.0", "creative commons zero", "licensed under creative commons zero"),
    ("cc0-1.0", "creativecommons org publicdomain zero", "creativecommons org publicdomain zero 1 0"),
    ("bsl-1.0", "boost software license version 1 0", "distributed under the boost software license version 1 0"),
]

#: Versions of the GNU licences: label, name, and the version as notices print it.
GNU_VERSIONS = [
    ("gpl-1.0", "general", "1"), ("gpl-2.0", "general", "2"), ("gpl-3.0", "general", "3"),
    ("lgpl-2.0", "library general", "2"), ("lgpl-2.0", "lesser general", "2 of the license"), ("lgpl-2.1", "lesser general", "2 1"),
    ("lgpl-3.0", "lesser general", "3"), ("agpl-3.0", "affero general", "3"),
]
#: Beginnings of the names that SPDX tags give licences; those of GNU licences follow from ``GNU_VERSIONS``.
SPDX = {
    "mit": "mit", "apache-2.0": "apache 2 0", "isc": "isc", "bsd": "bsd", "mpl-2.0": "mpl 2 0", "cc0-1.0": "cc0 1 0", "unlicense": "unlicense",
    "bsl-1.0": "bsl 1 0", "epl-1.0": "epl 1 0", "epl-2.0": "epl 2 0", "cc-by": "cc by", "cc-by-sa": "cc by sa", "cc-by-nc": "cc by nc", "cc-by-nd": "cc by nd",
}
#: Conditions that Creative Commons licences add to attribution, in short and in full.
CONDITIONS = {
    "sa": ["sharealike", "share alike"],
    "nc": ["noncommercial", "non commercial"],
    "nd": ["noderivatives", "noderivs", "no derivatives", "no derivs", "no derivative works"],
}

_SEPARATED = bytes(
    c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in (ord(chr(i).lower()) if i < 0x80 else i for i in range(256))
)


@dataclass(frozen=True)
class Template:
    label: str
    words: tuple[str, ...]
    key: tuple[int, int]  #: where the key phrase starts and ends in ``words``
    base: bool = False

    @property
    def yields(self) -> bool:
        """Whether the notice is none if its key phrase goes on to name another licence."""
        return self.label.startswith("cc-")


def gnu_notices() -> Iterator[tuple[str, str, str]]:
    """Label, key phrase and passage of file notices that name a version of a GNU licence."""
    for label, name, version in GNU_VERSIONS:
        name = f"gnu {name} public license"
        published = f"{name} as published by the free software foundation"
        for key in (f"{name} version {version}", f"{published} version {version}", f"{published} either version {version}"):
            yield label, key, f"under the terms of the {key}"
        key = f"version {version.removesuffix(' of the license')} of the {name}"
        yield label, key, f"under the terms of {key}"


def creative_commons_notices() -> Iterator[tuple[str, str, str]]:
    """Label, key phrase and passage of Creative Commons notices: short names, addresses and full names."""
    # "cc by" alone also stands in ordinary sentences.
    plain = ["under cc by", "under a cc by", "under the cc by", "license cc by", "licence cc by", "cc by license", "cc by licence"]
    plain += [f"{name} by {version}" for name in ("cc", "creative commons") for version in ("1 0", "2 0", "2 5", "3 0", "4 0")]
    for key in [*plain, "creativecommons org licenses by"]:
        yield "cc-by", key, key if "under" in key else f"licensed under {key}"
    for conditions in ("sa", "nc", "nd", "nc sa", "nc nd", "sa nc", "nd nc"):
        short = conditions.split()
        names = [f"{name} by {conditions}" for name in ("cc", "creative commons", "creativecommons org licenses")]
        names += [" ".join(["creative commons attribution", *full]) for full in product(*(CONDITIONS[x] for x in short))]
        for key in names:
            yield "-".join(["cc-by", *sorted(short)]), key, f"licensed under {key}"


def spdx_tags() -> Iterator[tuple[str, str, str]]:
    """Label, key phrase and passage of tags such as ``SPDX-License-Identifier: MIT``."""
    versions = {label: label.replace("-", " ").replace(".", " ") for label, *_ in GNU_VERSIONS}
    for label, name in (SPDX | versions).items():
        key = f"spdx license identifier {name}"
        yield label, key, key


def templates() -> list[Template]:
    """The base phrases and the licence passages as word sequences."""
    out = [Template(label, tuple(phrase.split()), (0, len(phrase.split())), True) for phrase, label in BASE_PHRASES]
    for label, key, passage in [*TEMPLATES, *gnu_notices(), *creative_commons_notices(), *spdx_tags()]:
        words, phrase = passage.split(), key.split()
        start = next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)
        out.append(Template(label, tuple(words), (start, start + len(phrase))))
    return out


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Codes, bounds and dictionary of words: runs of ASCII letters, digits and other scripts, A-Z in lower case."""
    bare = [(x.as_py() or "").encode().translate(_SEPARATED) for x in texts]
    codes, bounds, words = word_codes(pa.array(bare, pa.binary()).cast(pa.string()))
    return codes, bounds, words.to_pylist()


def document_frequencies(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many documents each word of ``vocabulary`` occurs."""
    ids = {w: i for i, w in enumerate(vocabulary)}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(ids), np.int64)
        for batch in text_batches(batches):
            codes, bounds, words = plain_words(batch.column("text"))
            known = np.array([ids.get(w, -1) for w in words] or [-1])[codes]
            at = np.flatnonzero(known >= 0)
            doc = np.searchsorted(bounds, at, "right") - 1
            total += np.bincount(np.unique(doc * len(ids) + known[at]) % len(ids), minlength=len(ids))
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary), pa.array(total)], ["word", "n"])

    counts = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "word string, n bigint")
    return {w: 0 for w in vocabulary} | dict(counts.groupBy("word").agg(F.sum("n")).collect())


class PositionalIndex:
    """Template words by how rare they are, with their positions in the templates."""

    def __init__(self, items: list[Template], frequency: dict[str, int]):
        self.ids = {w: i for i, w in enumerate(sorted({w for t in items for w in t.words}))}
        self.postings = []
        for item in items:
            start, end = item.key
            rarest = min(range(start, end), key=lambda i: (frequency.get(item.words[i], 0), i))
            self.postings.append((item, np.array([self.ids[w] for w in item.words]), rarest))

    def find(self, texts: pa.Array) -> tuple[np.ndarray, list[tuple[Template, np.ndarray, np.ndarray, np.ndarray]]]:
        """Word counts, and for each template the documents, places and matched shares of its notices."""
        codes, bounds, words = plain_words(texts)
        known = np.array([self.ids.get(w, -1) for w in words] or [-1])[codes]
        places = np.flatnonzero(known >= 0)
        order = places[np.argsort(known[places], kind="stable")]
        ends = np.searchsorted(known[order], np.arange(len(self.ids) + 1))
        found, starts = [], []
        continued = np.zeros(len(known) + 1, bool)  # words inside a notice that yields to longer ones, but the first
        for item, ids, rarest in self.postings:
            hits = order[ends[ids[rarest]] : ends[ids[rarest] + 1]]
            doc = np.searchsorted(bounds, hits, "right") - 1
            at = (hits - rarest)[:, None] + np.arange(len(ids))
            inside = (at >= bounds[doc][:, None]) & (at < bounds[doc + 1][:, None])
            same = inside & (known[np.clip(at, 0, max(len(known) - 1, 0))] == ids)
            real = same[:, slice(*item.key)].all(axis=1)
            start, length = (hits - rarest + item.key[0])[real], item.key[1] - item.key[0]
            if item.yields:
                continued[start[:, None] + np.arange(1, length)] = True
            starts.append(start)
            found.append((item, doc[real], start - bounds[doc[real]], same[real].mean(axis=1)))
        for i, (item, doc, at, share) in enumerate(found):
            if item.yields:
                last = ~continued[starts[i] + item.key[1] - item.key[0]]
                found[i] = item, doc[last], at[last], share[last]
        return np.diff(bounds), found


def license_notices(docs: DataFrame) -> DataFrame:
    """Licence notices in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``base_places`` (where the words of each base phrase
    start, counted from 0 and in order), ``base_labels``, ``labels`` (base ones included) and
    ``score``, the largest matched share of a template, 0 without any.  A null text is empty.
    Repeated rows are scanned each time; other columns are ignored; an empty table gives no rows.
    """
    items = templates()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    index = PositionalIndex(items, document_frequencies(texts, sorted({w for t in items for w in t.words})))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            n_words, found = index.find(batch.column("text"))
            places, base, labels = ([[] for _ in n_words] for _ in range(3))
            score = np.zeros(len(n_words))
            for item, doc, at, share in found:
                np.maximum.at(score, doc, share)
                for d, place in zip(doc.tolist(), at.tolist()):
                    labels[d].append(item.label)
                    if item.base:
                        base[d].append(item.label)
                        places[d].append(place)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(n_words), pa.array(map(sorted, places), pa.list_(pa.int64())),
                    pa.array([sorted(set(x)) for x in base], pa.list_(pa.string())),
                    pa.array([sorted(set(x)) for x in labels], pa.list_(pa.string())), pa.array(score),
                ],
                ["doc_id", "n_words", "base_places", "base_labels", "labels", "score"],
            )

    return texts.mapInArrow(
        run, "doc_id bigint, n_words bigint, base_places array<bigint>, base_labels array<string>, labels array<string>, score double"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return license_notices(table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size("base_places").cast("long").alias("n_base"),
        F.get("base_places", F.lit(0)).alias("first_word"), F.try_element_at("base_places", F.lit(-1)).alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )
