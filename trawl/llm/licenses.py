"""License notices in documents, found by comparing passages with notice templates.

A passage is a line or a paragraph. It matches a template when the Dice coefficient of their
word-pair sets reaches a threshold; that is only possible for passages within certain sizes, so
each passage meets just the templates whose size fits. All steps are DataFrame expressions.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Usual wordings of license notices, by SPDX identifier.
NOTICES: tuple[tuple[str, str], ...] = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)


def template_pairs(text: str) -> list[str]:
    """The distinct word pairs of a template, normalised as ``word_pairs`` does."""
    words = re.findall(r"[^\W_]+", text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)})


def word_pairs(passage: Column) -> Column:
    """The distinct pairs of neighbouring words, in lower case and without punctuation."""
    words = F.filter(F.split(F.lower(passage), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    joined = F.transform(F.arrays_zip(words.alias("a"), F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))).alias("b")),
                         lambda pair: F.concat(pair["a"], F.lit(" "), pair["b"]))
    return F.array_distinct(F.filter(joined, lambda pair: pair.isNotNull()))


def size_bounds(size: int, threshold: float) -> range:
    """Sizes of sets whose Dice coefficient with a set of ``size`` can reach ``threshold``."""
    return range(max(1, math.ceil(size * threshold / (2 - threshold) - 1e-9)),
                 math.floor(size * (2 - threshold) / threshold + 1e-9) + 1)


def find_licenses(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, threshold: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licenses named in each document: ``doc_id, license, n_passages, dice``.

    One row per document and license with at least one matching passage; ``dice`` is the best
    match. A passage counts once, for the license of its closest template (ties: the first in
    alphabetical order), however often its document is repeated. Null or empty texts, and
    passages of fewer than two words, match nothing. The list of notices is sent to every task;
    it is held in code or settings, so it does not grow with the documents. Columns other than
    the two named are ignored.
    """
    spark = docs.sparkSession
    rows = [(name, pairs, size) for name, text in notices if (pairs := template_pairs(text))
            for size in size_bounds(len(pairs), threshold)]
    templates = spark.createDataFrame(rows, "license string, template array<string>, size int")
    text = F.col(text_col)
    passages = F.array_distinct(F.concat(F.split(text, r"\R"), F.split(text, r"\R\s*\R")))
    found = (docs.select(F.col(id_col).alias("doc_id"), F.posexplode(passages).alias("passage", "words"))
             .withColumn("pairs", word_pairs(F.col("words"))).withColumn("size", F.size("pairs")))
    dice = 2 * F.size(F.array_intersect("pairs", "template")) / (F.size("pairs") + F.size("template"))
    return (found.join(F.broadcast(templates), (found["size"] == templates["size"]) & (dice >= threshold))
            .groupBy("doc_id", "passage").agg(F.min(F.struct((-dice).alias("unlike"), "license")).alias("best"))
            .groupBy("doc_id", F.col("best.license").alias("license"))
            .agg(F.count("*").alias("n_passages"), F.max(-F.col("best.unlike")).alias("dice")))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices in all documents."""
    return find_licenses(spark.read.parquet(f"{base_dir}/documents.parquet"))
