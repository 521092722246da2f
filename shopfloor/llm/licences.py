"""Licence notices in texts: a trained paragraph classifier, confirmed by templates.

Every line is read a dozen words at a time, so a notice weighs as much inside a
long line as on its own. The words become sparse vectors: the word pairs that
templates have too, and how many others there are. A multinomial logistic
regression, trained on the templates below and on the whole corpus, says which of
them hold a notice of some licence. Neighbouring finds are joined and cut to the
notices in them; the same classifier then names the family of each, or unknown. The
bar for a family comes from corpus text that was kept out of the training. A
prediction counts when the notice also shares enough word pairs with a template of
that family. Everything runs in the JVM.

Parts of the corpus with equal vectors are one training row that weighs as much as
all of them, so the training reads every text but keeps few rows.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, NGram, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.operators.layout import materialize, release, shared_cache

# Standard notices of each licence family, as files and pages state them.
TEMPLATES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache 2.0 License.",
        "Released under Apache 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This work is licensed under the GNU General Public License, version 3.",
        "This work is licensed under the GNU General Public License, version 2.",
        "Licensed under the GNU GPL version 3 or later.",
        "Licensed under GPL v3.",
        "Released under the GPLv3 License.",
        "Released under the GPLv2 License.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "SPDX-License-Identifier: GPL-3.0-only",
        "SPDX-License-Identifier: GPL-2.0-or-later",
        "SPDX-License-Identifier: GPL-2.0-only",
    ],
    "lgpl": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
        "Licensed under the GNU Lesser General Public License, version 3.",
        "Released under the LGPL License.",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Released under MIT.",
        "SPDX-License-Identifier: MIT",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Licensed under the BSD 3-Clause License.",
        "Licensed under the BSD 2-Clause License.",
        "Released under the BSD License.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "SPDX-License-Identifier: BSD-2-Clause",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "Licensed under the ISC License.",
        "SPDX-License-Identifier: ISC",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "Released under the MPL 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "cc-by": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ],
    "cc-by-sa": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ],
    "cc-by-nc": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ],
}
FAMILIES = ["unknown", *TEMPLATES]
# All windows of the corpus together weigh no more than this in the training; a template weighs 20.
CORPUS_WEIGHT = 20_000
MIN_OVERLAP = 0.6
# Lines are read so many words at a time, each time starting so many words further on.
WINDOW = 12
STEP = 4
# The chance of holding a notice of any family that makes a window worth a closer look.
LIKELY = 0.5
# A part of a longer line is held against so many word pairs at least, or a whole notice: stock phrases are shorter.
PART_PAIRS = 11
# So many foreign word pairs in a row may stand inside a notice: a changed word makes two.
FOREIGN_PAIRS = 2


def spelled_alike(text: Column | str) -> Column:
    """Text in lower case with one spelling of licence."""
    return F.replace(F.lower(text), F.lit("licence"), F.lit("license"))


def word_pairs(paragraphs: DataFrame) -> DataFrame:
    """Add ``pairs``: all neighbouring words of a ``paragraph``, in lower case without punctuation after them."""
    plain = F.regexp_replace(spelled_alike(F.trim("paragraph")), r"[.,;:!?()\"]+(?= |$)", "")
    return NGram(n=2, inputCol="words", outputCol="pairs").transform(paragraphs.withColumn("words", F.split(plain, " "))).drop("words")


def known_pairs(notices: dict[str, list[list[str]]]) -> list[str]:
    """The word pairs of all templates."""
    return sorted({p for ns in notices.values() for n in ns for p in n})


def marked(pairs: Column | str, known: list[str]) -> Column:
    """Word pairs with NULL for those that no template has."""
    return F.transform(pairs, lambda p: F.when(p.isin(known), p))


def shared_and_others(marks: Column) -> tuple[Column, Column]:
    """The distinct known pairs among ``marked`` ones, as ``shared``, and the number of ``others``."""
    return F.array_sort(F.array_distinct(F.array_compact(marks))).alias("shared"), F.size(F.filter(marks, lambda p: p.isNull())).alias("others")


def with_features(paragraphs: DataFrame, known: list[str]) -> DataFrame:
    """Add ``features``, a sparse vector of length 1 over the ``shared`` pairs and the number of ``others``."""
    out = CountVectorizerModel.from_vocabulary(known, inputCol="shared", outputCol="counts", binary=True).transform(paragraphs)
    out = VectorAssembler(inputCols=["counts", "rest"], outputCol="both").transform(out.withColumn("rest", F.sqrt("others")))
    return Normalizer(inputCol="both", outputCol="features").transform(out).drop("counts", "rest", "both")


def overlap(pairs: Column, notices: list[list[str]], least: Column | int = 3) -> Column:
    """Largest share of common word pairs between a paragraph and a notice, of the shorter one.

    A paragraph counts as ``least`` pairs at least.
    """
    held = F.greatest(F.size(F.array_distinct(pairs)), least if isinstance(least, Column) else F.lit(least))
    return F.array_max(
        F.transform(F.lit(notices), lambda n: F.size(F.array_intersect(pairs, n)) / F.least(held, F.size(n)))
    )


def paragraphs_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per line that is not blank: id, line number from 0 and the line."""
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(text_col, "\n")).alias("line", "paragraph"))
    return lines.where(F.trim("paragraph") != "")


def windows(lines: DataFrame, known: list[str], step: int = STEP) -> DataFrame:
    """Every line in parts of ``WINDOW`` words, one each ``step`` words.

    Parts have their ``written`` form, their ``shared`` pairs, the number of
    ``others`` and that of the first word.
    """
    written = F.split(F.trim("paragraph"), " ")
    rows = word_pairs(lines).select(
        "id", "line", F.xxhash64("paragraph").alias("whole"), F.size(written).alias("n_words"), written.alias("all_words"), marked("pairs", known).alias("all_marks")
    )
    last = F.greatest(F.ceil((F.col("n_words") - WINDOW) / step), F.lit(0)).cast("int") * step
    part = lambda s: F.struct(
        s.alias("start"), F.slice("all_words", s + 1, WINDOW).alias("written"), F.slice("all_marks", s + 1, WINDOW - 1).alias("marks")
    )
    parts = rows.select("id", "line", "whole", "n_words", F.inline(F.transform(F.sequence(F.lit(0), last, F.lit(step)), part)))
    return parts.select("id", "line", "whole", "n_words", "start", "written", *shared_and_others(F.col("marks")))


def likely_notices(lines: DataFrame, model: LogisticRegressionModel, known: list[str]) -> DataFrame:
    """The stretches of each line whose windows the classifier takes for notices, of whatever family.

    Lines with equal text and id come once, with their number as ``copies``.
    """
    chance = 1 - vector_to_array("probability")[0]
    line = ["id", "line", "whole", "n_words"]
    found = model.transform(with_features(windows(lines, known), known)).where(chance >= LIKELY)
    found = found.groupBy(*line, "start", "written").agg(F.count("*").alias("copies"))
    in_line = Window.partitionBy(*line).orderBy("start")
    apart = F.coalesce(F.col("start") > F.lag("start").over(in_line) + WINDOW, F.lit(False)).cast("int")
    found = found.withColumn("apart", apart).withColumn("stretch", F.sum("apart").over(in_line))
    following = F.lead("start").over(Window.partitionBy(*line, "stretch").orderBy("start"))
    # Of words that two windows share, the later window has them.
    own = F.slice("written", F.lit(1), F.coalesce(F.col("following") - F.col("start"), F.lit(WINDOW)))
    parts = F.array_sort(F.collect_list(F.struct("start", own.alias("words"))))
    return (
        found.withColumn("following", following).groupBy(*line, "stretch").agg(parts.alias("parts"), F.min("copies").alias("copies"))
        .select("id", "line", "n_words", "copies", F.array_join(F.flatten("parts.words"), " ").alias("paragraph"))
    )


def notice_parts(stretches: DataFrame, known: list[str]) -> DataFrame:
    """The notices in each ``paragraph``, in its place.

    A notice reaches from one word pair of a template to another. It ends where more
    than ``FOREIGN_PAIRS`` other pairs follow, or one that spans two sentences.
    """
    bare = F.transform("written", lambda w: F.regexp_replace(spelled_alike(w), r"[.,;:!?()\"]+$", ""))
    pairs = F.zip_with(F.expr("slice(bare, 1, size(bare) - 1)"), F.expr("slice(bare, 2, size(bare) - 1)"), lambda a, b: F.concat_ws(" ", a, b))
    # Positions of known pairs, from 1; a pair has the position of its first word.
    at = F.filter(F.transform("own", lambda p, i: F.when(p.isin(known), i + 1)), lambda i: i.isNotNull())
    apart = f"""(b - a > {FOREIGN_PAIRS + 1} or exists(slice(written, a + 1, b - a - 1), w -> w rlike '[.!?][)"]*$'))"""
    cuts = F.expr(f"filter(zip_with(slice(at, 1, size(at) - 1), slice(at, 2, size(at) - 1), (a, b) -> if({apart}, struct(a, b), null)), c -> c is not null)")
    parts = F.expr("zip_with(concat(array(at[0]), cuts.b), concat(cuts.a, array(at[size(at) - 1])), (a, b) -> array_join(slice(written, a, b - a + 2), ' '))")
    return (
        stretches.withColumn("written", F.split("paragraph", " ")).withColumn("bare", bare).withColumn("own", pairs)
        .withColumn("at", at).where("size(at) > 0").withColumn("cuts", cuts)
        .select("id", "line", "copies", F.explode(parts).alias("paragraph"))
    )


def _notice_pairs(spark: SparkSession) -> dict[str, list[list[str]]]:
    rows = spark.createDataFrame([(f, t) for f, ts in TEMPLATES.items() for t in ts], "family string, paragraph string")
    pairs: dict[str, list[list[str]]] = {}
    for r in word_pairs(rows).select("family", "pairs").collect():
        pairs.setdefault(r["family"], []).append(sorted(set(r["pairs"])))
    return pairs


def _shown() -> list[tuple[int, str, float]]:
    """Training rows for the families: whole templates, parts of long ones, and short ones amid other words."""
    rows = []
    for i, family in enumerate(FAMILIES):
        for text in TEMPLATES.get(family, []):
            words = text.split()
            rows.append((i, text, 20.0))
            rows += [(i, " ".join(words[a : a + WINDOW]), 20.0) for a in range(0, len(words) - WINDOW, STEP)]
            for before in range(0, WINDOW - len(words) + 1, 2):
                rows.append((i, " ".join(["_"] * before + words + ["_"] * (WINDOW - len(words) - before)), 5.0))
    return rows


def kinds_of_windows(lines: DataFrame, known: list[str]) -> DataFrame:
    """How often each combination of ``shared`` pairs and number of ``others`` occurs in all lines.

    The windows don't overlap, so every word counts once. Equal windows are all
    in the same ``half`` of the text.
    """
    half = F.pmod(F.xxhash64("written"), F.lit(2)).alias("half")
    return windows(lines, known, WINDOW).groupBy(half, "shared", "others").agg(F.count("*").alias("times"))


def train(
    spark: SparkSession, kinds: DataFrame, notices: dict[str, list[list[str]]], known: list[str]
) -> tuple[LogisticRegressionModel, float]:
    """The classifier and the least probability that a family must reach.

    ``kinds`` counts the windows of the corpus. Those that look like
    a notice are left out; half of the others teach the unknown class, and
    the bar lies above what the other half reaches.
    """
    n_pairs = F.greatest(F.size("shared") + F.col("others"), F.lit(3))
    plain = kinds.where(overlap(F.col("shared"), [n for ns in notices.values() for n in ns], n_pairs) < MIN_OVERLAP / 2)
    taught = plain.where("half = 0")
    weight = min(1.0, CORPUS_WEIGHT / (taught.agg(F.sum("times")).first()[0] or 1))
    shown = word_pairs(spark.createDataFrame(_shown(), "label int, paragraph string, weight double"))
    rows = shown.select(*shared_and_others(marked("pairs", known)), "label", "weight").union(
        taught.select("shared", "others", F.lit(0).alias("label"), (F.col("times") * weight).alias("weight"))
    )
    model = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=25, weightCol="weight")
    with shared_cache(with_features(rows, known).select("features", "label", "weight").coalesce(32)) as rows:
        model = model.fit(rows)
    best = F.array_max(F.slice(vector_to_array("probability"), 2, len(TEMPLATES)))
    highest = model.transform(with_features(plain.where("half = 1"), known)).agg(F.max(best)).first()[0]
    return model.setPredictionCol(""), min(max(highest or 0.0, 0.5), 0.9)


def licence_notices(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the licence notices of every text.

    Returns one row per notice: the id column, ``line`` (from 0), ``family``,
    ``probability``, ``template_overlap`` and ``notice``. NULL, empty and
    blank texts have none; copies each have their own. Rows without an id are
    scanned too. Other columns are ignored. ``notice`` is the whole line if it fits
    in a window of ``WINDOW`` words; a longer line can have several.

    All lines of all texts teach the unknown class, and all are classified.
    """
    notices = _notice_pairs(spark)
    known = known_pairs(notices)
    lines = paragraphs_of(docs, id_col, text_col)
    kinds, kinds_path = materialize(spark, kinds_of_windows(lines, known), "kinds-of-windows")
    model, bar = train(spark, kinds, notices, known)
    release(spark, kinds_path)
    found, _ = materialize(spark, likely_notices(lines, model, known), "likely-notices")
    short = F.col("n_words") <= WINDOW
    pieces = found.where(short).select("id", "line", "copies", "paragraph", F.lit(3).alias("least")).union(
        notice_parts(found.where(~short), known).withColumn("least", F.lit(PART_PAIRS))
    )
    chances = F.slice(vector_to_array("probability"), 2, len(TEMPLATES))
    pieces = word_pairs(pieces).select("*", *shared_and_others(marked("pairs", known)))
    scored = model.transform(with_features(pieces, known)).withColumn("chances", chances)
    scored = scored.withColumn("probability", F.array_max("chances")).where(F.col("probability") >= bar)
    family = F.element_at(F.lit(list(TEMPLATES)), F.array_position("chances", F.col("probability")).cast("int"))
    shared = F.lit(0.0)
    for name, own in notices.items():
        shared = F.when(F.col("family") == name, overlap(F.col("pairs"), own, F.col("least"))).otherwise(shared)
    return (
        scored.withColumn("family", family).withColumn("template_overlap", shared)
        .where(F.col("template_overlap") >= MIN_OVERLAP)
        .withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
        .select(F.col("id").alias(id_col), "line", "family", "probability", "template_overlap", F.col("paragraph").alias("notice"))
    )
