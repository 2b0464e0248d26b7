"""Licence notices in documents, found by a trained classifier of paragraphs.

Word n-grams of a paragraph are hashed into sparse features of a logistic regression with one class
per licence family and one for everything else. Its probability bar is calibrated on paragraphs kept
out of the training, and a prediction counts only if a template of the family confirms it. A paragraph
is a line, or the lines that a notice is wrapped over.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmarts.llm.storage import Scratch, documents

OTHER = "unknown"

TEMPLATES = (
    ("Apache", "Licensed under the Apache License, Version 2.0"),
    ("Apache", "you may not use this file except in compliance with the License"),
    ("Apache", "This project is released under the Apache 2.0 license"),
    ("Apache", "SPDX-License-Identifier: Apache-2.0"),
    ("Apache", "distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND"),
    ("Apache", "Apache License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "This software is available under the terms of the MIT license"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MIT", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"),
    ("MIT", "MIT License"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"),
    ("ISC", "ISC License"),
    ("ISC", "SPDX-License-Identifier: ISC"),
    ("GPL", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL", "you can redistribute it and or modify it under the terms of the GNU General Public License"),
    ("GPL", "This program is distributed under the GPL license, version 2 or later"),
    ("GPL", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("GPL", "GNU General Public License"),
    ("LGPL", "you can redistribute it and or modify it under the terms of the GNU Lesser General Public License"),
    ("LGPL", "GNU Lesser General Public License"),
    ("LGPL", "SPDX-License-Identifier: LGPL-3.0-or-later"),
    ("AGPL", "you can redistribute it and or modify it under the terms of the GNU Affero General Public License"),
    ("AGPL", "GNU Affero General Public License"),
    ("AGPL", "SPDX-License-Identifier: AGPL-3.0-or-later"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD", "Released under the three clause BSD license"),
    ("BSD", "SPDX-License-Identifier: BSD-3-Clause"),
    ("BSD", "Redistributions of source code must retain the above copyright notice, this list of conditions"),
    ("BSD", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions"),
    ("BSD", "BSD 3-Clause License"),
    ("MPL", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL", "SPDX-License-Identifier: MPL-2.0"),
    ("CC0", "dedicated to the public domain under the Creative Commons CC0 1.0 Universal license"),
    ("CC0", "SPDX-License-Identifier: CC0-1.0"),
    ("CC-BY", "Licensed under CC BY 4.0"),
    ("CC-BY", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA", "licensed under a Creative Commons Attribution ShareAlike 4.0 International License"),
    ("CC-BY-NC", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC", "licensed under a Creative Commons Attribution NonCommercial 4.0 International License"),
)
"""Licence family and wording of public notices, and sentences and titles of the licences themselves."""

OTHER_WORDINGS = (
    "All rights reserved, no licence is granted", "He lost his driving licence last year",
    "The licence fee will rise in April", "Copyright belongs to the respective authors",
    "Permission to leave early was refused", "The shop is licensed to sell wine",
    "A fishing license costs ten dollars", "The public general hospital has a new version of the form",
    "Use of this site is subject to our terms", "The software is available free of charge",
    "Licensed for private use only", "Read the license agreement before you install the program",
)
"""Paragraphs that share words with notices but name no licence family."""

MARKS = ("licens", "licenc", "permi", "redistribut", "spdx", "apache", "gnu general", "gplv", "bsd-", "mozilla public",
         "creative commons", "cc by", "cc-by")
"""What a notice says or names, in lower case. Lines with any of these are classified, as are all that a template confirms."""

LINE_BREAK = r"\r\n|\n|\r"

MOST_LINES = 6
"""Lines that one notice is wrapped over at most; one over more lines is found in parts."""

CORPUS_SAMPLE = 2000
"""Documents, on average, whose paragraphs train the class of everything else: one of each, and those with a mark."""

CONFIRMED = 0.6
"""Least part of a template's words that a paragraph has."""

MISTAKEN = 0.01
"""Part of the paragraphs of no family that may pass the probability bar."""

EVERYDAY = frozenset("a all an and any are as be by can for in is it may not of on or that the this to under with without you".split())
"""Words of the templates that most English texts hold."""

_BETWEEN = r"[^\p{L}\p{N}]+"
_WORDINGS = [(family, sorted(set(re.findall(r"[^\W_]+", wording.lower())))) for family, wording in TEMPLATES]


def telling_words() -> list[str]:
    """Words of which every paragraph that a template confirms has at least one.

    A paragraph lacks at most the unconfirmed part of a template's words, so it has one of any larger
    number of them; the longest that are not EVERYDAY are taken, which are rare in other texts.
    """
    def rare(word: str) -> tuple[bool, int]:
        return word not in EVERYDAY, len(word)

    return sorted({w for _, words in _WORDINGS for w in sorted(words, key=rare)[-(len(words) - _least(words) + 1):]})


def _least(words: list[str]) -> int:
    """How many of a template's words confirm it."""
    return next(n for n in range(len(words) + 1) if n / len(words) >= CONFIRMED)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), _BETWEEN), "")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is worked out once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _marked(text: Column) -> Column:
    return _let(F.lower(text), lambda lower: reduce(or_, [F.contains(lower, F.lit(mark)) for mark in MARKS]))


def _best(words: Column, wordings: list[list[str]]) -> Column:
    """The largest part of one of the wordings that is among the words."""
    listed = F.from_json(F.lit(json.dumps(wordings)), "array<array<string>>")
    return F.array_max(F.transform(listed, lambda wording: F.size(F.array_intersect(words, wording)) / F.size(wording)))


ALL_WORDINGS = [words for _, words in _WORDINGS]
FEWEST = min(map(_least, ALL_WORDINGS))


def _paragraphs(known: Column, marked: Column) -> Column:
    """Places of the paragraphs to classify, as start and length in lines.

    `known` has the templates' words in each line. Runs of lines that confirm a template are taken from the
    best match on, the shortest first among equals, if none of their lines is taken; then lines with a
    mark. A run begins and ends with a line that has a template's word, since it matches as well without
    another line there.
    """
    telling = F.lit(telling_words())

    def runs(line: Column, start: Column) -> Column:
        lengths = F.filter(F.sequence(F.lit(1), F.least(F.lit(MOST_LINES), F.size(known) - start)),
                           lambda length: F.size(F.get(known, start + length - 1)) > 0)
        found = F.transform(lengths, lambda length: F.struct(
            (-_let(F.array_distinct(F.flatten(F.slice(known, start + 1, length))), lambda run: F.when(
                (F.size(run) >= FEWEST) & F.arrays_overlap(run, telling), _best(run, ALL_WORDINGS)).otherwise(0.0))).alias("away"),
            length.alias("length"), start.alias("start")))
        return F.when(F.size(line) > 0, found)

    confirmed = F.filter(F.flatten(F.filter(F.transform(known, runs), lambda r: r.isNotNull())), lambda r: r["away"] <= -CONFIRMED)
    lines = F.transform(F.filter(F.transform(marked, lambda m, i: F.when(m, i)), lambda i: i.isNotNull()),
                        lambda i: F.struct(F.lit(0.0).alias("away"), F.lit(1).alias("length"), i.alias("start")))
    return _let(F.array_sort(F.concat(confirmed, lines)), lambda found: F.aggregate(
        found, F.slice(found, 1, 0), lambda taken, r: F.when(
            F.exists(taken, lambda t: (t["start"] < r["start"] + r["length"]) & (r["start"] < t["start"] + t["length"])), taken)
        .otherwise(F.array_append(taken, r))))


def possible_notices(docs: DataFrame) -> DataFrame:
    """doc_id, paragraph (number of its first line, from 0), text and matches (by family) of all that may be notices."""
    templates = F.lit(sorted({w for wording in ALL_WORDINGS for w in wording}))
    # Columns that lambdas use stay columns of the next step too, so that they are not worked out for each line;
    # for the same reason the places are listed with an outer explode, which puts no filter before them.
    lines = (docs.where("text is not null").where(_marked(F.col("text")) | F.arrays_overlap(F.split(F.lower("text"), _BETWEEN), F.lit(telling_words())))
             .select("doc_id", F.split("text", LINE_BREAK).alias("lines"))
             .select("doc_id", "lines", F.transform("lines", lambda x: F.array_intersect(_words(x), templates)).alias("known"),
                     F.transform("lines", _marked).alias("marked")))
    places = lines.select("doc_id", "lines", "known", "marked", _paragraphs(F.col("known"), F.col("marked")).alias("places"))
    found = places.select("doc_id", "lines", "known", F.explode_outer("places").alias("at")).where("at is not null")
    run = [F.col("at.start") + 1, F.col("at.length")]
    families = list(dict.fromkeys(f for f, _ in _WORDINGS))
    by_family = F.create_map(*[c for f in families for c in (
        F.lit(f), _best(F.col("run"), [words for family, words in _WORDINGS if family == f]))])
    return (found.select("doc_id", F.col("at.start").alias("paragraph"), F.array_join(F.slice("lines", *run), "\n").alias("text"),
                         F.flatten(F.slice("known", *run)).alias("run"))
            .select("doc_id", "paragraph", "text", by_family.alias("matches")))


def _versions(rows: DataFrame) -> DataFrame:
    """Each wording whole, without its first or last words, and amid other words."""
    w = _words(F.col("text"))
    n = F.size(w)
    cuts = F.array(w, F.slice(w, 2, n), F.slice(w, 1, F.greatest(n - 1, F.lit(1))), F.slice(w, 2, F.greatest(n - 2, F.lit(1))),
                   F.concat(F.array(F.lit("the"), F.lit("text")), w), F.concat(w, F.array(F.lit("see"), F.lit("notice"))))
    return rows.select("family", F.posexplode(cuts).alias("version", "words"))


class NoticeClassifier:
    """A fitted model, the families by class number and the calibrated probability bar."""

    def __init__(self, model: PipelineModel, families: list[str], bar: float):
        self.model, self.families, self.bar = model, families, bar

    def classified(self, paragraphs: DataFrame) -> DataFrame:
        """Adds family (`unknown` where unsure or unconfirmed), probability and template_match."""
        scores = vector_to_array("_probability")
        names = F.array(*[F.lit(f) for f in self.families])
        predicted = (self.model.transform(paragraphs.withColumn("words", _words(F.col("text"))))
                     .withColumn("probability", F.array_max(scores))
                     .withColumn("_named", F.element_at(names, F.array_position(scores, F.col("probability")).cast("int"))))
        sure = (F.col("probability") >= self.bar) & (F.col("template_match") >= CONFIRMED)
        match = F.coalesce(F.try_element_at("matches", F.col("_named")), F.lit(0.0))
        return predicted.withColumn("template_match", match).withColumn("family", F.when(sure, F.col("_named")).otherwise(OTHER)).select(
            *[c for c in paragraphs.columns if c != "matches"], "family", "probability", "template_match")


def fit(spark: SparkSession, docs: DataFrame) -> NoticeClassifier:
    """Trains on versions of the templates against other wordings and a sample of the corpus.

    One version of each wording is kept out, and the bar, at least one half, is where no more than MISTAKEN
    of the kept out paragraphs of no family pass for one. The few thousand training rows, whatever the
    size of the corpus, are one partition: each turn of the optimiser is a job of its own.
    """
    families = [OTHER, *dict.fromkeys(f for f, _ in TEMPLATES)]
    listed = json.dumps([{"family": f, "text": t} for f, t in (*TEMPLATES, *((OTHER, t) for t in OTHER_WORDINGS))])
    wordings = spark.range(1).select(F.inline(F.from_json(F.lit(listed), "array<struct<family:string,text:string>>")))
    total = max(docs.count(), 1)
    drawn = docs.where(F.xxhash64("doc_id", F.lit("draw")) / F.lit(2.0 ** 64) + 0.5 < min(1.0, CORPUS_SAMPLE / total))
    one = F.pmod(F.xxhash64("doc_id", "text"), F.size("lines"))
    plain = (drawn.where("text is not null").select("doc_id", "text", F.split("text", LINE_BREAK).alias("lines"))
             .select(one.alias("one"), F.posexplode("lines").alias("at", "text")).where((F.col("one") == F.col("at")) | _marked(F.col("text")))
             .select(F.lit(OTHER).alias("family"), "text", _words(F.col("text")).alias("words"))
             .where(_best(F.col("words"), ALL_WORDINGS) < CONFIRMED))
    label = F.array_position(F.array(*[F.lit(f) for f in families]), F.col("family")) - 1
    rows = Scratch(spark).keep("training", _versions(wordings).unionByName(
        plain.select("family", F.pmod(F.xxhash64("text"), F.lit(6)).cast("int").alias("version"), "words"))
        .withColumn("label", label.cast("double")).withColumn("weight", F.when(F.size("words") > 0, 1.0).otherwise(0.0))).coalesce(1)
    stages = [NGram(n=2, inputCol="words", outputCol="_pairs"),
              HashingTF(numFeatures=1 << 12, binary=True, inputCol="words", outputCol="_single"),
              HashingTF(numFeatures=1 << 13, binary=True, inputCol="_pairs", outputCol="_double"),
              VectorAssembler(inputCols=["_single", "_double"], outputCol="_features"),
              LogisticRegression(featuresCol="_features", labelCol="label", weightCol="weight", probabilityCol="_probability",
                                 rawPredictionCol="_raw", predictionCol="_prediction", regParam=1e-3, maxIter=60, family="multinomial")]
    model = Pipeline(stages=stages).fit(rows.where("version != 3"))
    others = model.transform(rows.where("version = 3 and label = 0")).select(
        F.array_max(F.slice(vector_to_array("_probability"), 2, len(families))).alias("p"))
    return NoticeClassifier(model, families, max(0.5, others.agg(F.percentile("p", 1 - MISTAKEN)).first()[0] or 0.0))


def notices(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row for every paragraph that may be a licence notice, with its family or `unknown`.

    Returns doc_id, paragraph, text, family, probability and template_match. NULL and empty texts
    have no paragraphs; repeated rows give repeated results.
    """
    docs = docs.select("doc_id", "text")
    return fit(spark, docs).classified(possible_notices(docs))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    return notices(spark, documents(spark, source_dir))
