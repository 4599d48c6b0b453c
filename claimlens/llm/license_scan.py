"""Find licence phrases and notices in documents by diagonal voting.

Every run of two words of a text is joined with the places of the same run in
the templates.  Runs of a copied passage all have the same offset between text
and template: they vote for one diagonal.  A phrase must be whole on its
diagonal.  For longer notices, neighbouring diagonals are merged, so a few
words may be missing or added, and the span is kept if enough different places
of the template are in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.words import chunks, find_words, shingles, word_hashes

GRAM_WORDS = 2
# Phrases that name a licence; each must occur word for word.
PHRASES = (("gpl", "gnu general public license"), ("apache", "apache license"), ("cc-by", "cc by"), ("mit", "mit license"))
# More exact names, which must also occur word for word, and the notices of licences, found with gaps.
NOTICES = (
    ("agpl", "gnu affero general public license"),
    ("apache-2.0", "apache license version 2 0"),
    ("apache-2.0", "apache license 2 0"),
    ("apache-2.0", "spdx license identifier apache 2 0"),
    ("bsd", "bsd 2 clause"),
    ("bsd", "bsd 3 clause"),
    ("bsd", "bsd license"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-sa", "cc by sa"),
    ("cc-by", "creative commons attribution"),
    ("gpl-2.0", "gnu general public license version 2"),
    ("gpl-2.0", "gnu general public license v2"),
    ("gpl-2.0", "spdx license identifier gpl 2 0"),
    ("gpl-3.0", "gnu general public license version 3"),
    ("gpl-3.0", "gnu general public license v3"),
    ("gpl-3.0", "spdx license identifier gpl 3 0"),
    ("lgpl", "gnu lesser general public license"),
    ("mit", "spdx license identifier mit"),
    ("mpl-2.0", "mozilla public license 2 0"),
    ("mpl-2.0", "mozilla public license version 2 0"),
    ("mpl-2.0", "mozilla public license v 2 0"),
    ("apache-2.0", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license "
                   "you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met "
            "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license "
            "as published by the free software foundation"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software "
            "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense "
            "and or sell copies of the software"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed with this file"),
)
SHIFT = 2            # diagonals this far apart are one passage
LEAST_SHARE = 0.75   # of a notice's runs that its span must hold,
SHORT_RUNS = 8       # unless it has fewer runs than this: then all, on one diagonal
STRETCH = 1.25       # words of a span for each word of its notice, at most


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    words = find_words(texts, "not_alnum", lower=True)
    runs, at, offsets = shingles(word_hashes(words), words.first, GRAM_WORDS)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    return runs.view(np.int64), at - words.first[owner], owner, words.counts


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A first row for each document (its id and word count) and one for each run of words."""
    row = TaskContext.get().partitionId() << 33
    for batch in batches:
        for rows in chunks(batch):
            grams, at, owner, counts = _grams(rows.column("text"))
            none = pa.nulls(rows.num_rows, pa.int64())
            names = ["row", "doc_id", "n_words", "at", "gram"]
            yield pa.record_batch([pa.array(np.arange(rows.num_rows) + row), rows.column("doc_id"), pa.array(counts, pa.int64()), none, none], names=names)
            empty = [pa.nulls(len(at), t) for t in (rows.schema.field("doc_id").type, pa.int64())]
            yield pa.record_batch([pa.array(owner + row), *empty, pa.array(at, pa.int64()), pa.array(grams)], names=names)
            row += rows.num_rows


def _templates(df: DataFrame, phrases: tuple, notices: tuple) -> DataFrame:
    """Place of every run in every template; as small as the tuples above."""
    known = [*phrases, *notices]
    grams, at, owner, counts = _grams(pa.array([text for _, text in known]))
    rows = [(int(g), int(o), int(a), known[o][0], bool(o < len(phrases)), int(counts[o]) - 1) for g, a, o in zip(grams, at, owner, strict=True)]
    return df.sparkSession.createDataFrame(rows, "gram long, template int, place int, label string, phrase boolean, runs int")


def license_spans(docs: DataFrame, phrases: tuple = PHRASES, notices: tuple = NOTICES) -> DataFrame:
    """Verified spans, and one row with null ``label`` for each document.

    Result: row (a number for each document), doc_id and n_words (only in the
    document's own row), label, phrase, start (word, from 0), share (of the
    template's runs that the span holds).
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    runs = docs.select("doc_id", "text").mapInArrow(_runs, f"row long, doc_id {kind}, n_words long, at long, gram long")
    votes = runs.join(F.broadcast(_templates(docs, phrases, notices)), "gram", "left").where("template is not null or n_words is not null")
    diagonals = votes.groupBy("row", "template", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.max("label").alias("label"), F.max("phrase").alias("phrase"),
        F.max("runs").alias("runs"), F.collect_set("place").alias("places"), F.min("at").alias("start"), F.max("at").alias("end"))
    near = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.when(F.col("phrase") | (F.col("runs") < SHORT_RUNS) | (F.col("diagonal") - F.lag("diagonal").over(near) > SHIFT), 1).otherwise(0)
    # A run that occurs twice in the text is still one place of the template.
    passages = diagonals.withColumn("_new", apart).withColumn("passage", F.sum("_new").over(near)).select("*", F.explode_outer("places").alias("place"))
    merged = passages.groupBy("row", "template", "passage").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.max("label").alias("label"), F.max("phrase").alias("phrase"),
        F.max("runs").alias("runs"),
        F.min("start").alias("start"), F.max("end").alias("end"), (F.size(F.collect_set("place")) / F.max("runs")).alias("share"))
    whole = F.when(F.col("phrase") | (F.col("runs") < SHORT_RUNS), 1.0).otherwise(LEAST_SHARE)
    verified = (F.col("share") >= whole) & (F.col("end") - F.col("start") < F.col("runs") * STRETCH)
    return merged.where(F.col("label").isNull() | verified).drop("template", "passage", "runs", "end")


def scan_licenses(docs: DataFrame, phrases: tuple = PHRASES, notices: tuple = NOTICES) -> DataFrame:
    """What licences each document names.

    Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII; A-Z count as a-z.  Null and empty texts have no words and no
    labels.  Repeated rows are scanned one by one; other columns are ignored.

    Result: doc_id, n_words, n_base (places of phrases), first_word and
    last_word (their smallest and largest start), base_labels, labels (with
    those of notices; sorted, joined by commas), score (best share of a span).
    """
    place = F.when(F.col("phrase"), F.col("start"))
    return license_spans(docs, phrases, notices).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.count(place).alias("n_base"),
        F.min(place).alias("first_word"), F.max(place).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("phrase"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.coalesce(F.max(F.when(F.col("label").isNotNull(), F.col("share"))), F.lit(0.0)).alias("score")).drop("row")
