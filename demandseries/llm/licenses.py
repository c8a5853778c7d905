"""Finds license notices in texts, whole or with small changes, and short phrases that name a license.

Every run of ``gram_words`` words of a text is hashed and joined with the same runs of
the templates. Where a template stands in a text, its runs lie on one diagonal:
place in the text less place in the template is the same for all. A word put in
or left out moves the rest to a neighbouring diagonal.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandseries.llm.tables import saved
from demandseries.llm.words import WordMemo

# Phrases that name a license, each with its label.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Further phrases, and the sentences by which authors put their work under a license.
NOTICES = {
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction": "mit",
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
    "with the License.": "apache",
    "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
    "Free Software Foundation": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies.": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
}

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BATCH_WORDS = 1 << 18


def _gram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words, from the hashes of the words."""
    n = max(0, len(words) - length + 1)
    hashes = np.zeros(n, np.uint64)
    for at in range(length):
        hashes = hashes * _FACTOR + words[at:at + n]
    return hashes.view(np.int64)


def _hashed_words(text: bytes, memo: WordMemo) -> np.ndarray:
    """Hashes of the words in a UTF-8 text; only A to Z count as lower case."""
    words = _WORD.findall(text.lower())
    return np.fromiter(map(memo.__getitem__, words), np.uint64, len(words))


def _rolling_grams(lengths: list[int]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row per run of words, and one per text with ``doc_id`` in which ``place`` is its number of words."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = WordMemo(xxhash.xxh64_intdigest)
        names = ["row", "doc_id", "place", "gram"]

        def rolled(runs: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
            rows = np.repeat([row for row, _ in runs], [len(grams) for _, grams in runs])
            places = np.concatenate([np.arange(len(grams)) for _, grams in runs])
            grams = np.concatenate([grams for _, grams in runs])
            return pa.RecordBatch.from_arrays(
                [pa.array(rows), pa.nulls(len(rows), pa.int64()), pa.array(places), pa.array(grams)], names)

        for batch in batches:
            runs, held, n_words = [], 0, []
            for row, text in zip(batch["row"].to_pylist(), batch["text"].cast(pa.binary()), strict=True):
                words = _hashed_words(text.as_py(), memo)
                n_words.append(len(words))
                runs += [(row, _gram_hashes(words, length)) for length in lengths]
                held += len(words)
                if held >= _BATCH_WORDS:
                    yield rolled(runs)
                    runs, held = [], 0
            if held:
                yield rolled(runs)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], pa.array(n_words, pa.int64()), pa.nulls(len(n_words), pa.int64())], names)
    return run


def find_templates(docs: DataFrame, templates: dict[str, str], gram_words: int = 5, max_shift: int = 4,
                   min_share: float = 0.5) -> DataFrame:
    """Find where the texts of ``docs`` hold a template, word for word or with small changes.

    Takes ``doc_id`` and ``text`` and leaves other columns out. ``templates`` maps each text to its
    label. Words are runs of digits and letters, of which A to Z count as lower case.

    Returns a row for each row: ``doc_id``, ``n_words`` and ``spans``, an array in text order with
    ``template``, ``label``, ``first_word`` (from 0), ``last_word`` and ``share``, the part of the template's runs
    that the span holds, at least ``min_share``. Diagonals up to ``max_shift`` apart are one span. A
    template of at most ``gram_words`` words is a single run: it is found only word for word, and at each
    place. Null and empty texts have no words, and templates without words are never found.

    Only the runs that a template has are shuffled, so very common words, long texts and large groups
    of copies cost no more than other text. The table of templates is given by the caller and broadcast.
    """
    spark, memo = docs.sparkSession, WordMemo(xxhash.xxh64_intdigest)
    known, lengths = [], set()
    for template, label in templates.items():
        words = _hashed_words(template.encode(), memo)
        length = min(gram_words, len(words))
        if length:
            lengths.add(length)
            hashes = _gram_hashes(words, length).tolist()
            known += [(template, label, len(hashes), length, at, gram) for at, gram in enumerate(hashes)]
    grams = spark.createDataFrame(known, "template string, label string, grams int, length int, at long, gram long")

    # Rows of equal id and text share their spans.
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    found = saved(texts.withColumn("row", F.xxhash64("doc_id", "text"))
                  .mapInArrow(_rolling_grams(sorted(lengths)), "row long, doc_id long, place long, gram long")
                  .join(F.broadcast(grams), "gram", "left").where("gram is null or template is not null"), "matching-runs")
    template = ["row", "template", "label", "grams", "length"]
    diagonals = (found.where("gram is not null").withColumn("diagonal", F.col("place") - F.col("at"))
                 .repartition("row").groupBy(*template, "diagonal").agg(F.collect_set("at").alias("held")))
    along = Window.partitionBy(*template).orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along)
    starts = F.when((apart > max_shift) | (F.col("grams") == 1), 1).otherwise(0)
    spans = (diagonals.withColumn("_starts", starts).withColumn("_span", F.sum("_starts").over(along))
             .groupBy(*template, "_span")
             .agg(F.min(F.col("diagonal") + F.array_min("held")).alias("first_word"),
                  F.max(F.col("diagonal") + F.array_max("held") + F.col("length") - 1).alias("last_word"),
                  F.size(F.array_distinct(F.flatten(F.collect_list("held")))).alias("_held"))
             .withColumn("share", F.col("_held") / F.col("grams")).where(F.col("share") >= min_share)
             .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
                 "first_word", "last_word", "template", "label", "share"))).alias("spans")))
    none = F.array().cast(spans.schema["spans"].dataType)
    return (found.where("gram is null").select("row", "doc_id", F.col("place").alias("n_words"))
            .join(spans, "row", "left").select("doc_id", "n_words", F.coalesce("spans", none).alias("spans")))
