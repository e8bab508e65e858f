"""Which licences the documents' texts declare.

A softmax regression over hashed words and word pairs judges every passage of 3
to 24 words, at every word, over line breaks too. Passages that speak for a family
rather than for the unknown class are then compared with the family's names and
sentences, which must stand there word by word and not be denied. The model is
trained on phrasings of the notices and on a bounded sample of the corpus as the
unknown class, part of which is held back to calibrate how clear a lead must be.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import cycle, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.llm import textscan
from crmlake.llm.state import hashed_sample, small_batches


def _versions(forms: str, versions: str) -> list[str]:
    return [form.format(v) for form in forms.split("|") for v in versions.split()]


#: How each family is named in notices; a version also stands for those that begin with it, such as 2 for 2.1-or-later.
NAMES = {
    "AGPL": _versions("GNU Affero General Public License version {}|GNU Affero General Public License v{}|AGPL-{}|AGPLv{}|AGPL v{}", "1 3"),
    "Apache": [*_versions("Apache License, Version {}|Apache License {}|Apache-{}|Apache {} license", "1.0 1.1 2.0"), "Apache License v2.0"],
    "BSD": [*_versions("BSD {}-Clause License|BSD-{}-Clause", "1 2 3 4"), "BSD license"],
    "CC-BY": _versions("CC BY {}|Creative Commons Attribution {}", "1.0 2.0 2.5 3.0 4.0"),
    "CC-BY-NC": _versions("CC BY-NC {}|Creative Commons Attribution-NonCommercial {}", "1.0 2.0 2.5 3.0 4.0"),
    "CC-BY-NC-ND": _versions("CC BY-NC-ND {}|Creative Commons Attribution-NonCommercial-NoDerivatives {}|Creative Commons Attribution-NonCommercial-NoDerivs {}", "1.0 2.0 2.5 3.0 4.0"),
    "CC-BY-NC-SA": _versions("CC BY-NC-SA {}|Creative Commons Attribution-NonCommercial-ShareAlike {}", "1.0 2.0 2.5 3.0 4.0"),
    "CC-BY-ND": _versions("CC BY-ND {}|Creative Commons Attribution-NoDerivatives {}|Creative Commons Attribution-NoDerivs {}", "1.0 2.0 2.5 3.0 4.0"),
    "CC-BY-SA": _versions("CC BY-SA {}|Creative Commons Attribution-ShareAlike {}", "1.0 2.0 2.5 3.0 4.0"),
    "CC0": ["CC0 1.0", "CC0 1.0 Universal public domain dedication"],
    "EPL": _versions("Eclipse Public License v{}|Eclipse Public License v {}|Eclipse Public License {}|Eclipse Public License, version {}|EPL-{}", "1.0 2.0"),
    "GPL": _versions("GNU General Public License, version {}|GNU General Public License v{}|GPL-{}|GPLv{}|GPL v{}", "1 2 3"),
    "ISC": ["ISC License", "ISC licence"],
    "LGPL": _versions("GNU Lesser General Public License version {}|GNU Lesser General Public License v{}|LGPL-{}|LGPLv{}|LGPL v{}", "2 3") + ["GNU Library General Public License"],
    "MIT": ["MIT License", "MIT licence"],
    "MPL": _versions("Mozilla Public License, version {}|Mozilla Public License {}|MPL-{}|MPL {}", "1.0 1.1 2.0"),
    "Unlicense": ["The Unlicense"],
}
#: Names that count only after an opening, as they also mean other things.
SHORT_NAMES = {"AGPL": ["AGPL", "GNU Affero General Public License"], "Apache": ["Apache License"], "BSD": ["BSD", "0BSD"], "CC0": ["CC0"], "EPL": ["EPL", "Eclipse Public License"], "GPL": ["GPL", "GNU GPL", "GNU General Public License"],
               "LGPL": ["LGPL", "GNU LGPL", "GNU Lesser General Public License"], "ISC": ["ISC"], "MIT": ["MIT"], "MPL": ["MPL", "Mozilla Public License"], "Unlicense": ["Unlicense"]}
#: What stands before a name.
OPENINGS = ["Licensed under", "Licensed under the", "This work is licensed under", "This work is licensed under the", "Released under the", "Released under",
            "Distributed under the terms of the", "This program is free software under the", "SPDX-License-Identifier:", "Available under the", "Published under the", "License:"]
#: Opening sentences of licence texts.
GRANTS = {
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "GPL": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}
#: Disclaimers that only one family's text has.
WARRANTIES = {
    "MIT": ["without warranty of any kind, express or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. "
            "In no event shall the authors or copyright holders be liable"],
    "BSD": ["This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties"],
}
#: Uses of the same words that declare no licence.
OTHER_USES = ["The driver showed a license at the border", "a public version of the general report", "He was licensed to work under the new law", "released under pressure on Monday",
              "a common creative idea", "The Apache people live in Arizona", "She studied at MIT in Boston", "All rights reserved", "Copyright of the authors"]

UNKNOWN = 0
FAMILIES = ["", *sorted(NAMES)]
BUCKETS = 1 << 15
#: Words of the passages that are judged, shortest first.
SIZES = (3, 6, 12, 24)
#: Words on each side of a judged passage in which its template may begin or end.
AROUND = 40
#: Passages of the corpus that training and calibration see.
SAMPLED = 6_000
#: Share of unlicensed passages that may be taken for a notice before templates are compared.
FALSE_ALARMS = 1e-2
#: Words that are judged at a time.
STRETCH = 1 << 15
WORD = np.array([chr(c).isalnum() if c < 128 else True for c in range(256)])
LOWER = np.array([ord(chr(c).lower()) if c < 128 else c for c in range(256)], np.uint8)
LETTERS = re.compile(r"[^\W_]+")


def _words(block: textscan.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word, ASCII letters in lower case."""
    data = LOWER[block.data]
    member = WORD[data]
    # Signs beyond ASCII separate words too: U+0080 to U+00BF in two bytes, U+2000 to U+207F in three.
    two, three = np.flatnonzero(data == 0xC2), np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] & 0xFE == 0x80))
    for signs, width in ((two, 2), (three, 3)):
        for k in range(width):
            member[signs + k] = False
    starts, ends = textscan.runs(member, block.starts)
    return starts, ends, textscan.span_hash(textscan.prefix_hash(data), starts, ends)


def _features(hashes: np.ndarray) -> np.ndarray:
    """Bucket of each word and of each pair with the word after it."""
    pairs = textscan.mix(hashes * np.uint64(textscan.BASE) + np.append(hashes[1:], np.uint64(0)))
    return (np.stack([hashes, pairs], axis=1) % np.uint64(BUCKETS)).astype(np.int64)


class Model:
    """Weights by n-gram bucket and family; ``least`` is the lead over the unknown class from which a family counts."""

    def __init__(self) -> None:
        self.weights = np.zeros((BUCKETS, len(FAMILIES)), np.float32)
        self.bias = np.zeros(len(FAMILIES), np.float32)
        self.least = 0.0

    def fit(self, passages: list[str], labels: np.ndarray, epochs: int = 8, rate: float = 0.5) -> Model:
        features, known = [], []
        for block in textscan.blocks(pa.array(passages, pa.large_string())):
            starts, _, hashes = _words(block)
            for i, (a, b) in enumerate(zip(np.searchsorted(starts, block.starts), np.searchsorted(starts, block.ends)), block.first):
                if a < b:
                    features.append(_features(hashes[a:b]).ravel()[:-1])
                    known.append(labels[i])
        known = np.array(known)
        shuffled, squares = np.random.default_rng(7), np.full_like(self.weights, 1e-2)
        for _ in range(epochs):
            for batch in np.array_split(shuffled.permutation(len(features)), max(1, len(features) // 64)):
                sizes = np.array([len(features[i]) for i in batch])
                roots = np.sqrt(sizes)[:, None].astype(np.float32)
                flat = np.concatenate([features[i] for i in batch])
                slope = np.add.reduceat(self.weights[flat], np.cumsum(sizes) - sizes) / roots + self.bias
                slope = np.exp(slope - slope.max(axis=1, keepdims=True))
                slope /= slope.sum(axis=1, keepdims=True)
                slope[np.arange(len(batch)), known[batch]] -= 1
                self.bias -= 0.1 * rate * slope.mean(axis=0)
                order = np.argsort(flat, kind="stable")
                used, new = np.unique(flat[order], return_index=True)
                change = np.add.reduceat(np.repeat(slope / roots, sizes, axis=0)[order], new)
                squares[used] += change**2
                self.weights[used] -= rate * change / np.sqrt(squares[used])
        return self

    def leads(self, hashes: np.ndarray, stops: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """First word, end and each family's lead for all passages of all ``SIZES``; ``stops`` is where each word's text ends."""
        over = self.weights[:, 1:] - self.weights[:, :1]
        for low in range(0, len(hashes), STRETCH):
            part = _features(hashes[low : low + STRETCH + SIZES[-1]])
            pairs = over[part[:, 1]]
            sums = np.zeros((len(part) + 1, over.shape[1]))
            np.cumsum(over[part[:, 0]] + pairs, axis=0, out=sums[1:])
            first = np.arange(min(STRETCH, len(hashes) - low))
            for size in SIZES:
                end = np.minimum(first + size, stops[low + first] - low)
                lead = (sums[end] - sums[first] - pairs[end - 1]) / np.sqrt(2 * (end - first) - 1)[:, None]
                yield first + low, end + low, lead + (self.bias[1:] - self.bias[0])

    def greatest_lead(self, text: str) -> float:
        """The greatest lead of any family in any passage of a text."""
        hashes = np.concatenate([_words(block)[2] for block in textscan.blocks(pa.array([text]))])
        return max((float(lead.max()) for _, _, lead in self.leads(hashes, np.full(len(hashes), len(hashes)))), default=-np.inf)

    def predicted(self, hashes: np.ndarray, stops: np.ndarray) -> list[tuple[int, int, int, float]]:
        """Stretches of words that speak for a family: first word, end, family and greatest lead."""
        found = []
        for first, end, lead in self.leads(hashes, stops):
            at, family = np.nonzero(lead > self.least)
            found.append(np.stack([family + 1, first[at], end[at], lead[at, family]], axis=1))
        rows = np.concatenate([np.zeros((0, 4)), *found])
        if not len(rows):
            return []
        rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
        # Passages of a family that overlap are one stretch.
        shift = rows[:, 0] * (len(hashes) + 1)
        reach = np.maximum.accumulate(rows[:, 2] + shift)
        new = np.flatnonzero(np.append(True, (rows[:, 1] + shift)[1:] >= reach[:-1]))
        ends, best = (np.maximum.reduceat(rows[:, k], new) for k in (2, 3))
        return [(int(a), int(b), int(f), float(x)) for a, b, f, x in zip(rows[new, 1], ends, rows[new, 0], best)]


def _any(templates: list[str]) -> str:
    return "|".join(r"[\W_]+".join(LETTERS.findall(t)) for t in sorted(templates, key=len, reverse=True))


def notices() -> list[tuple[str, str]]:
    """Phrasings of every family's notices with their families; long ones in passages of 12 words."""
    # In an expression of several licences, a name follows another one.
    made = [(f"{opening} {name}", family) for family, names in NAMES.items() for opening, name in product([*OPENINGS, "or", "and"], [*names, *SHORT_NAMES.get(family, [])])]
    for texts in (GRANTS, WARRANTIES):
        for family, (text,) in texts.items():
            words = text.split()
            made += [(" ".join(words[i : i + 12]), family) for i in range(max(1, len(words) - 11))] * 5
    return made


def train(docs: DataFrame, sampled: int = SAMPLED) -> Model:
    """A model for this corpus, from the notices and about ``sampled`` of its passages.

    Passages that name a licence, and texts with a licence's own sentences, are left
    out of the unknown class, a third of which calibrates the lead. Without documents, the notices alone count.
    """
    words, longest = F.split("text", r"\s+"), SIZES[-1]
    passage = F.array_join(F.slice(words, F.lit(1) + F.pmod(F.xxhash64("text"), F.greatest(F.size(words) - longest, F.lit(1))).cast("int"), longest), " ")
    chosen = hashed_sample(docs.where("length(text) > 0").select("doc_id", "text"), F.col("doc_id"), sampled)
    sentences = _any([text for texts in (GRANTS, WARRANTIES) for (text,) in texts.values()])
    rows = chosen.where(~F.col("text").rlike(f"(?i){sentences}")).select(passage.alias("passage"), F.xxhash64("text").alias("key"))
    rows = rows.where(~F.col("passage").rlike("(?i)licen[cs]e|SPDX|creative commons|GPL")).collect()  # bounded by the sample
    unknown = [r.passage for r in sorted(rows, key=lambda r: (r.key, r.passage))]
    held, used = unknown[::3], [x for i, x in enumerate(unknown) if i % 3]
    made = notices()
    passages, labels = [*OTHER_USES * 20], [UNKNOWN] * len(OTHER_USES) * 20
    # Both classes come in all sizes; a notice shorter than its passage stands within other text.
    for size, text in product(SIZES, used):
        passages.append(" ".join(text.split()[:size]))
        labels.append(UNKNOWN)
    filler = cycle(used or [""])
    for k, (size, (notice, family)) in enumerate(product(SIZES, made)):
        free = max(0, size - len(LETTERS.findall(notice)))
        other, before = next(filler).split()[:free], k % (free + 1)
        passages.append(" ".join([*other[:before], notice, *other[before:]]))
        labels.append(FAMILIES.index(family))
    model = Model().fit(passages, np.array(labels))
    leads = [model.greatest_lead(text) for text in held]
    if leads:
        model.least = max(0.0, float(np.quantile(leads, 1 - FALSE_ALARMS)))
    return model


#: A field that holds a licence, or an expression of several such as ``Apache-2.0 OR MIT``.
FIELD = r"(?:SPDX[\W_]+License[\W_]+Identifier|licen[cs]e)[^\w:]{0,9}:[\W_]{0,9}"
OPENED = rf"(?:{FIELD}(?:[\w.+-]+[\s()]+(?:or|and|with)[\s(]+){{0,9}}|(?:{_any([o for o in OPENINGS if ':' not in o])})[\W_]+)"
#: What a notice of each family holds: one of its names or sentences, word by word.
TEMPLATES = {family: [*names, *GRANTS.get(family, []), *WARRANTIES.get(family, [])] for family, names in NAMES.items()}
NOTICES = {family: re.compile(rf"(?<![^\W_])(?:{OPENED}(?:{_any([*templates, *SHORT_NAMES.get(family, [])])})|{_any(templates)})(?![^\W_])", re.IGNORECASE) for family, templates in TEMPLATES.items()}
#: What stands before a notice that it denies, in the same sentence.
DENIED = re.compile(r"(?:\b(?:not|never|no longer|instead of|rather than)|n['\u2019]t)(?! only)[^\w.!?;]+(?:\w+[^\w.!?;]+){0,4}$", re.IGNORECASE)


def confirmed(family: str, before: str, passage: str, after: str) -> bool:
    """Whether a template of the family stands in the passage, or reaches into it, without being denied."""
    text = before + passage + after
    return any(m.end() > len(before) and m.start() < len(before) + len(passage) and not DENIED.search(text[max(0, m.start() - 100) : m.start()])
               for m in NOTICES[family].finditer(text))


def _declared(texts: pa.Array, model: Model) -> list[list[dict]]:
    """The confirmed passages of each text."""
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    for block in textscan.blocks(texts):
        starts, ends, hashes = _words(block)
        firsts, lasts = np.searchsorted(starts, block.starts), np.searchsorted(starts, block.ends)
        for a, b, family, lead in model.predicted(hashes, np.repeat(lasts, lasts - firsts)):
            own = int(np.searchsorted(lasts, a, side="right"))
            low, high = max(firsts[own], a - AROUND), min(lasts[own], b + AROUND)
            cuts = [starts[low], starts[a], ends[b - 1], ends[high - 1]]
            before, passage, after = (block.data[x:y].tobytes().decode() for x, y in zip(cuts, cuts[1:]))
            if confirmed(FAMILIES[family], before, passage, after):
                found[block.first + own].append({"family": FAMILIES[family], "passage": passage, "probability": float(1 / (1 + np.exp(-lead)))})
    return found


def scan(docs: DataFrame, model: Model) -> DataFrame:
    """One row per document: ``doc_id``, its ``licenses`` in order of name, and the passages that declare them.

    ``passages`` holds the family, the text that speaks for it and how much likelier
    it is than no licence. Null and empty texts declare nothing; repeated rows are
    judged one by one; very long texts are judged whole, a stretch at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textscan.parts(batches):
            found = _declared(batch.column(1), model)
            names = [sorted({x["family"] for x in own}) for own in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.list_(pa.string())), pa.array(found, pa.list_(pa.struct([("family", pa.string()), ("passage", pa.string()), ("probability", pa.float64())])))], ["doc_id", "licenses", "passages"])

    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    return small_batches(docs.select("doc_id", "text")).mapInArrow(run, f"doc_id {kind}, licenses array<string>, passages array<struct<family: string, passage: string, probability: double>>")


def declared_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence families that each document declares, with the passages that say so."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return scan(docs, train(docs))
