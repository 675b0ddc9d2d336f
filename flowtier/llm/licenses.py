"""Licence notices in texts, found by a trained paragraph classifier.

A sparse logistic regression over word n-grams names the licence family of a
paragraph, or none.  A prediction counts only with enough probability and if
the paragraph shares enough word pairs with a notice of that family; otherwise
the paragraph is reported as unknown.  Everything runs as DataFrame
expressions and MLlib stages, without Python on the executors.
"""

from __future__ import annotations

import functools

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtier.llm.texts import documents

# Usual short notices by licence family.  "none" has sentences that use the same words otherwise.
NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under Apache 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ],
    "mit": [
        "Released under the MIT license.",
        "Licensed under MIT.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
    ],
    "gpl-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GPLv3.",
        "Licensed under the GNU GPL 3.0.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
    ],
    "bsd": [
        "Released under the BSD license.",
        "Licensed under BSD 3-Clause.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the MPL 2.0.",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "cc0-1.0": [
        "Released into the public domain under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    "all-rights-reserved": [
        "All rights reserved.",
        "Copyright by the author. All rights reserved.",
    ],
    "none": [
        "He lost his driving licence and had to ask for permission to use the family car.",
        "The conference was released from its conditions and the rights of the public were discussed.",
        "A copy of the letter was reserved for the general, who was free to modify the terms.",
        "The software works in most versions and the source of the error is known.",
        "Copyright law grants authors rights that a licence may pass on to others.",
        "Tables at the restaurant are reserved for all guests with a permit.",
        "She studied physics at MIT and now teaches in Boston.",
        "The Apache lived in the mountains of the southwest.",
        "Mozilla and GNU are known for their programs.",
        "Many old songs are in the public domain today.",
    ],
}
# What names a family: its names, abbreviations and the opening words of notices without a name.
# MIT follows a word in lower case, since texts in capitals have the German "mit" too.
NAMES = {
    "apache-2.0": r"\bApache\b|\bASL\b",
    "mit": r"[a-z]\W{1,3}MIT\b|(?i:\bunder (the )?(mit|expat)\b|\bmit licen|permission is hereby granted)",
    "gpl-3.0": r"(?i:\bgpl|gnu general public)",
    "bsd": r"(?i:\bbsd\b|redistributions? (and use|in|of) (in )?(source|binary))",
    "mpl-2.0": r"(?i:\bmpl\b|mozilla)",
    "cc-by": r"(?i:\bcc[- ]?by\b(?![- ](sa|nc|nd))|creative commons attribution(?! ?-))",
    "cc-by-sa": r"(?i:\bcc[- ]?by[- ]sa\b|attribution ?- ?share ?alike)",
    "cc-by-nc": r"(?i:\bcc[- ]?by[- ]nc\b|attribution ?- ?non ?-?commercial)",
    "cc0-1.0": r"(?i:\bcc[- ]?0|public domain|waived all copyright)",
    "all-rights-reserved": r"(?i:rights reserved)",
}
# A text speaks of a licence if it names a family, one without notices here, or uses a word for licensing.
CUES = "|".join([
    *NAMES.values(), r"(?i:\b[al]gpl|\bgnu\b|\b(epl|eupl|cddl|ofl|wtfpl)\b|creative commons|\bcc[- ]by)|\bISC\b",
    r"(?i:li[cz]en[csz]|copyright|copyleft|©|free software|open[- ]source|permission is hereby|redistribut)"])
WORDS = r"[^\p{L}\p{N}]+"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), WORDS), lambda w: w != "")


def _pairs(words: Column) -> Column:
    return F.when(F.size(words) > 1, F.transform(
        F.sequence(F.lit(1), F.size(words) - 1), lambda i: F.array_join(F.slice(words, i, 2), " "))).otherwise(words)


def train(spark: SparkSession, copies: int = 40):
    """The fitted pipeline and its family names.

    It learns from ``copies`` variants of each notice: words are left out at
    random, and some variants have other words around them.
    """
    families = sorted(NOTICES)
    notices = spark.createDataFrame(
        [(families.index(f), t) for f in families for t in NOTICES[f]], "label int, text string")
    other = F.array_join(F.transform(F.sequence(F.lit(1), F.pmod("variant", F.lit(7))), lambda i: F.substring(
        F.sha2(F.concat_ws(":", "text", "variant", i), 256), 1, 5)), " ")
    variants = notices.withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))).select(
        "label", F.filter(
            _words(F.concat_ws(" ", F.when(F.col("variant") % 3 == 1, other), "text", F.when(F.col("variant") % 3 == 2, other))),
            lambda w, i: (F.col("variant") < 3) | (F.pmod(F.xxhash64(w, i, "variant"), F.lit(10)) > 0)).alias("words"))
    stages = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="single", numFeatures=1 << 12, binary=True),
        NGram(n=2, inputCol="words", outputCol="double_words"),
        HashingTF(inputCol="double_words", outputCol="double", numFeatures=1 << 12, binary=True),
        VectorAssembler(inputCols=["single", "double"], outputCol="features"),
        LogisticRegression(regParam=0.002, elasticNetParam=0.5, maxIter=30, family="multinomial"),
    ])
    return stages.fit(variants.coalesce(1)), families


def find_licenses(docs: DataFrame, min_probability: float = 0.5, min_shared: float = 0.5) -> DataFrame:
    """Licence paragraphs: ``doc_id``, ``paragraph`` (line of the text, from 0),
    ``family``, ``probability`` and ``shared``, the best notice's part of word pairs found.

    ``family`` is unknown if the paragraph speaks of a licence, but doesn't
    name the family, or its probability or its likeness to a notice is too low.  Paragraphs that the
    classifier takes for ordinary text, and null or empty texts, give no row.
    """
    model, families = train(docs.sparkSession)
    lines = docs.filter(F.col("text").rlike(CUES)).select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "line"))
    # A paragraph may run on around the notice, so it is judged by its sentences with a cue.
    parts = lines.filter(F.col("line").rlike(CUES)).select("doc_id", "paragraph", F.explode(
        F.split("line", r"(?<=[.!?])\s+(?=\p{Lu})")).alias("sentence")).filter(F.col("sentence").rlike(CUES))
    judged = model.transform(parts.withColumn("words", _words(F.col("sentence")))).withColumn(
        "probabilities", vector_to_array("probability")).select(
        "doc_id", "paragraph", "sentence", "words", F.array_max("probabilities").alias("probability"),
        F.element_at(F.array(*[F.lit(f) for f in families]), F.col("prediction").cast("int") + 1).alias("family"))
    pairs = _pairs(F.col("words"))
    likeness = functools.reduce(lambda rest, f: F.when(F.col("family") == f, F.greatest(F.lit(0.0), *[
        F.size(F.array_intersect(_pairs(_words(F.lit(notice))), pairs)) / F.size(F.array_distinct(_pairs(_words(F.lit(notice)))))
        for notice in NOTICES[f]])).otherwise(rest), [f for f in families if f != "none"], F.lit(0.0))
    named = functools.reduce(
        lambda rest, f: F.when(F.col("family") == f, F.col("sentence").rlike(NAMES[f])).otherwise(rest), NAMES, F.lit(False))
    sure = named & (F.col("probability") >= min_probability) & (F.col("shared") >= min_shared)
    return judged.filter("family != 'none'").withColumn("shared", likeness).select(
        "doc_id", "paragraph", F.when(sure, F.col("family")).otherwise("unknown").alias("family"), "probability", "shared")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(documents(spark, folder))
