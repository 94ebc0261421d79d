"""Licence notices in texts, found by a positional index of rare words.

Each licence template is indexed by its rarest words, rarity being measured on
the scanned corpus itself. A text looks its words up there; words that stand at
the same relative position as in a template point to one place, where the
template's mandatory phrases decide.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlens.llm.arrow_batches import text_slices, with_arrays, with_fields

# Phrases that name a licence by themselves.
NAMING_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Licence label, notice text, phrases that the notice must contain.
TEMPLATES = [
    ("mit", "Released under the MIT License", ["mit license"]),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
        ["permission is hereby granted free of charge", "to deal in the software"],
    ),
    (
        "apache-2",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License",
        ["apache license version 2"],
    ),
    (
        "gpl-3",
        "licensed under the GNU General Public License, version 3",
        ["gnu general public license", "version 3"],
    ),
    (
        "gpl-3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License",
        ["gnu general public license", "version 3"],
    ),
    (
        "gpl-2",
        "you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License",
        ["gnu general public license", "version 2"],
    ),
    (
        "bsd-3-clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ["redistribution and use in source and binary forms"],
    ),
    (
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ["mozilla public license v 2"],
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ["distribute this software for any purpose with or without fee"],
    ),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", ["cc by nc"]),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", ["cc by sa"]),
    ("cc-by", "Licensed under CC BY 4.0", ["cc by 4"]),
    (
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        ["creative commons attribution noncommercial"],
    ),
    (
        "cc-by-sa",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        ["creative commons attribution sharealike"],
    ),
    ("cc0", "Creative Commons CC0 1.0 Universal Public Domain Dedication", ["cc0 1 0 universal"]),
]

# Words by which each template is found.
RARE_WORDS = 4
# Words that may be missing or added before a template's aligned words shift apart.
SLACK = 3

_IS_WORD = {*range(48, 58), *range(97, 123), *range(128, 256)}
_TO_WORDS = bytes(
    code + 32 if 65 <= code <= 90 else code if code in _IS_WORD else 32 for code in range(256)
)


def split_words(text: str) -> list[bytes]:
    """Words of letters, digits and characters beyond ASCII, A-Z taken as a-z."""
    return text.encode().translate(_TO_WORDS).split()


def phrase_places(words: list[bytes], phrase: bytes) -> list[int]:
    """Numbers of the words where ``phrase`` begins, overlapping places included."""
    joined, wanted = b" " + b" ".join(words) + b" ", b" " + phrase + b" "
    places, at, number, counted = [], joined.find(wanted), 0, 0
    while at >= 0:
        number += joined.count(b" ", counted, at)
        counted = at
        places.append(number)
        at = joined.find(wanted, at + 1)
    return places


@dataclass
class LicenceIndex:
    """Postings (template, position) of each template's rarest words."""

    idf: dict[bytes, float]

    def __post_init__(self) -> None:
        self.templates = [
            (label, split_words(notice), [phrase.encode() for phrase in phrases])
            for label, notice, phrases in TEMPLATES
        ]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.rare: list[set[bytes]] = []
        for number, (_, words, _) in enumerate(self.templates):
            rarest = sorted(set(words), key=lambda word: (-self.idf.get(word, 0.0), word))
            self.rare.append(set(rarest[:RARE_WORDS]))
            for at, word in enumerate(words):
                if word in self.rare[-1]:
                    self.postings[word].append((number, at))

    def labels(self, words: list[bytes]) -> dict[str, float]:
        """Licences whose notice stands in ``words``, each with its best score.

        The score is the share of the notice, weighed by rarity, that stands
        there. Half of the notice's rare words must agree on the place.
        """
        if self.postings.keys().isdisjoint(words):
            return {}
        votes: dict[tuple[int, int], set[bytes]] = defaultdict(set)
        for at, word in enumerate(words):
            for number, place in self.postings.get(word, ()):
                # Neighbouring offsets share a vote, so that a few odd words do no harm.
                for near in {(at - place) // SLACK, (at - place + SLACK - 1) // SLACK}:
                    votes[number, near].add(word)
        found: dict[str, float] = {}
        for (number, near), agreed in votes.items():
            if 2 * len(agreed) < len(self.rare[number]):
                continue
            label, notice, phrases = self.templates[number]
            start = max(0, near * SLACK - SLACK)
            window = words[start : near * SLACK + len(notice) + 2 * SLACK]
            text = b" " + b" ".join(window) + b" "
            if all(b" " + phrase + b" " in text for phrase in phrases):
                present = set(window)
                total = sum(1 + self.idf.get(word, 0.0) for word in notice)
                share = sum(1 + self.idf.get(word, 0.0) for word in notice if word in present)
                found[label] = max(found.get(label, 0.0), share / total)
        return found


def fit_licence_index(docs: DataFrame, text: str = "text") -> LicenceIndex:
    """Index the templates by how few of all documents use each of their words."""
    vocabulary = {word for _, notice, _ in TEMPLATES for word in split_words(notice)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for _, texts in text_slices(batches, text):
            for value in texts:
                counts[b""] += 1
                counts.update(vocabulary.intersection(split_words(value)))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([word.decode() for word in counts], pa.string()),
                pa.array(counts.values(), pa.int64()),
            ],
            names=["word", "n"],
        )

    rows = (
        docs.select(text)
        .mapInArrow(count, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    used = {row.word.encode(): row.n for row in rows}
    total = used.get(b"", 0)
    return LicenceIndex({w: math.log((total + 1) / (used.get(w, 0) + 1)) for w in vocabulary})


def scan_licences(docs: DataFrame, index: LicenceIndex, text: str = "text") -> DataFrame:
    """Add what licences each whole text names.

    ``n_words``; ``phrase_starts``, word numbers of all naming phrases;
    ``phrase_labels`` and ``notice_labels``, sorted arrays of licences found by
    phrase and by template; ``licence_score``, 1 for a phrase, else the best
    template score, 0 for none. A null text counts as an empty one.
    """
    added = {
        "n_words": ("long", pa.int64()),
        "phrase_starts": ("array<long>", pa.list_(pa.int64())),
        "phrase_labels": ("array<string>", pa.list_(pa.string())),
        "notice_labels": ("array<string>", pa.list_(pa.string())),
        "licence_score": ("double", pa.float64()),
    }
    docs = docs.drop(*added)
    phrases = [(phrase.encode(), label) for phrase, label in NAMING_PHRASES.items()]

    def scan(value: str) -> tuple:
        words = split_words(value)
        notices = index.labels(words)
        starts, named = [], set()
        for phrase, label in phrases:
            if places := phrase_places(words, phrase):
                starts += places
                named.add(label)
        score = 1.0 if named else max(notices.values(), default=0.0)
        return len(words), sorted(starts), sorted(named), sorted(notices), score

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, text):
            columns = zip(*map(scan, texts))
            arrays = (pa.array(values, kind) for values, (_, kind) in zip(columns, added.values()))
            yield with_arrays(batch, **dict(zip(added, arrays)))

    return docs.mapInArrow(run, with_fields(docs, *(f"{k} {v[0]}" for k, v in added.items())))
