"""Licence notices in documents.

A notice may stand among other words. So the part of a paragraph that has most
of a template's runs of one to three words is classified by logistic regression
on such runs. The classes are licence families and unknown text; their
probabilities are calibrated on texts that the fit hasn't seen. A family counts
as found when the part has enough of one of its own templates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Notices by licence family, as authors put them into files.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0"),
    "BSD": (
        "Use of this source code is governed by a BSD-style license.",
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "SPDX-License-Identifier: GPL-3.0-or-later"),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0."),
}

UNKNOWN = "unknown"

#: Paragraphs of the corpus that the fit takes as unknown text, at most.
SAMPLE_PARAGRAPHS = 20_000

#: Made-up variants of each template for the fit.
VARIANTS = 60

#: Words that may stand between those of a notice.
EXTRA_WORDS = 3

#: Least probability, and least share of a template's word runs.
MIN_PROBABILITY, MIN_SIMILARITY = 0.5, 0.5

_WORD = re.compile(r"[^\W_]+(?:\.\d+)*")


def word_runs(paragraph: str) -> set[str]:
    words = _WORD.findall(paragraph.lower())
    return {" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)}


@dataclass
class LicenceModel:
    """Weights of the word runs that occur in templates; no others bear on a class."""

    classes: list[str]
    vocabulary: dict[str, int]
    weights: np.ndarray
    sharpness: float
    templates: dict[str, list[set[str]]]

    def features(self, paragraph: str) -> list[int]:
        return [self.vocabulary[run] for run in word_runs(paragraph) if run in self.vocabulary]

    def probabilities(self, found: list[list[int]]) -> np.ndarray:
        """Class probabilities for lists of features; the last weight row is the bias."""
        sums = np.stack([self.weights[own].sum(axis=0) / np.sqrt(max(1, len(own))) for own in found]) + self.weights[-1]
        return _softmax(sums * self.sharpness)

    def parts(self, paragraph: str, features: list[int]) -> list[tuple[str, float, str]]:
        """``family, share, part`` for each template of which one part of the paragraph has enough."""
        present, out, words = set(features), [], None
        for family, templates in self.templates.items():
            for template in templates:
                if len(present & {self.vocabulary[run] for run in template}) < MIN_SIMILARITY * len(template):
                    continue
                words = words or _WORD.findall(paragraph.lower())
                width = sum(" " not in run for run in template) + EXTRA_WORDS
                best = (0.0, "")
                for start in range(len(words) - 1):
                    if f"{words[start]} {words[start + 1]}" in template:
                        part = words[start:start + width]
                        while part[-1] not in template:
                            part.pop()
                        text = " ".join(part)
                        best = max(best, (len(word_runs(text) & template) / len(template), text), key=lambda x: x[0])
                if best[0] >= MIN_SIMILARITY:
                    out.append((family, *best))
        return out


def _softmax(values: np.ndarray) -> np.ndarray:
    powers = np.exp(values - values.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def fit(unknown: list[str], templates: dict[str, tuple[str, ...]], seed: int = 3) -> LicenceModel:
    """Fit on variants of the templates and on ``unknown`` paragraphs."""
    random = np.random.default_rng(seed)
    runs = {family: [word_runs(text) for text in texts] for family, texts in templates.items()}
    vocabulary = {run: i for i, run in enumerate(sorted({run for own in runs.values() for one in own for run in one}))}
    classes = [*templates, UNKNOWN]
    model = LicenceModel(classes, vocabulary, np.zeros((len(vocabulary) + 1, len(classes))), 1.0, runs)
    filler = [word for text in unknown[:500] for word in text.split()[:20]] or ["text"]
    texts, labels = [], []
    for label, family in enumerate(templates):
        for template in templates[family]:
            for _ in range(VARIANTS):
                # Some words get lost and others stand around the notice.
                words = [word for word in template.split() if random.random() > 0.05]
                before, after = (list(random.choice(filler, random.integers(0, 4))) for _ in range(2))
                texts.append(" ".join([*before, *words, *after]))
                labels.append(label)
    # Pieces of notices by themselves don't name a family.
    alone = [" ".join(random.choice(template.split(), 3)) for own in templates.values() for template in own for _ in range(VARIANTS // 4)]
    ordinary = [text for text in unknown if not model.parts(text, model.features(text))]
    texts += ordinary + alone
    labels += [len(classes) - 1] * (len(ordinary) + len(alone))
    found = [model.features(text) for text in texts]
    x = np.zeros((len(texts), len(vocabulary) + 1), np.float32)
    for i, own in enumerate(found):
        x[i, own] = 1 / np.sqrt(max(1, len(own)))
    x[:, -1] = 1
    y = np.eye(len(classes), dtype=np.float32)[labels]
    aside = random.random(len(texts)) < 0.2
    share = (1 / y[~aside].sum(axis=0).clip(1))[np.array(labels)[~aside]][:, None] / len(classes)
    speed = np.zeros_like(model.weights)
    for _ in range(400):
        slope = x[~aside].T @ ((_softmax(x[~aside] @ model.weights) - y[~aside]) * share) + 1e-5 * model.weights
        speed = 0.9 * speed - 4.0 * slope
        model.weights = model.weights + speed
    scores = x[aside] @ model.weights
    loss = lambda sharpness: -np.log((_softmax(scores * sharpness) * y[aside]).sum(axis=1).clip(1e-9)).mean()
    model.sharpness = float(min(np.geomspace(0.25, 4, 33), key=loss))
    return model


def sample_paragraphs(docs: DataFrame, text_col: str, n: int) -> list[str]:
    """Up to ``n`` paragraphs of the distinct texts with the smallest hashes.

    The hashes are found first, so tasks send only the texts that are chosen.
    """
    rows = docs.filter(F.col(text_col).isNotNull()).select(F.xxhash64(text_col).alias("order"), F.substr(text_col, F.lit(1), F.lit(2000)).alias("text"))
    last = rows.select("order").distinct().orderBy("order").limit(n // 10).agg(F.max("order")).first()[0]
    chosen = rows.filter(F.col("order") <= F.lit(last)).groupBy("order").agg(F.min("text").alias("text"))
    texts = [row["text"] for row in chosen.orderBy("order").collect()]
    return [line for text in texts for line in text.split("\n") if line.strip()][:n]


def find_licences(docs: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, paragraph, family, probability, similarity, notice`` for each licence notice.

    ``paragraph`` counts the lines of the text from 0; ``similarity`` is the share
    of a template's word runs found. A line may name several families. Null and empty texts have
    no notices; a repeated row gives its notices again.
    """
    model = fit(sample_paragraphs(docs, text_col, SAMPLE_PARAGRAPHS), templates)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = {run for run in model.vocabulary if " " in run}
        seen_in_known = {word for run in known for word in run.split()}
        for batch in batches:
            places, found = [], []
            for row, (doc_id, text) in enumerate(zip(batch["doc_id"], batch["text"])):
                for number, line in enumerate(text.split("\n")):
                    words = _WORD.findall(line.lower())
                    # Without two template words side by side nothing but unknown can come out.
                    if any(a in seen_in_known and f"{a} {b}" in known for a, b in zip(words, words[1:])):
                        for family, share, part in model.parts(line, model.features(line)):
                            places.append(((row, doc_id, number, line), family, share))
                            found.append(model.features(part))
            best = {}
            for (place, family, share), chances in zip(places, model.probabilities(found) if found else []):
                chance = float(chances[model.classes.index(family)])
                if chance == chances.max() and chance >= MIN_PROBABILITY:
                    best[place, family] = max(best.get((place, family), (0.0, 0.0)), (share, chance))
            rows = [(doc_id, number, family, chance, share, line) for ((_, doc_id, number, line), family), (share, chance) in best.items()]
            out = pd.DataFrame(rows, columns=["doc_id", "paragraph", "family", "probability", "similarity", "notice"])
            yield out.astype({"doc_id": "Int64"})

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return chosen.mapInPandas(run, "doc_id long, paragraph int, family string, probability double, similarity double, notice string")
