"""Licence notices in texts, found by their word runs on a common diagonal.

Where a text repeats a template, word ``p`` of the text matches word ``t`` of the
template at a constant offset ``p - t``, the diagonal. So the hashes of all short word
runs of the corpus are joined to the template's, and matches are counted for each
diagonal. A changed, missing or added word only moves the rest to a neighbouring
diagonal, and neighbours are merged. The merged span is then verified: only runs that
follow each other as in the notice count, and each place of the notice once.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.llm.shingles import chunks, runs_of_words, word_hashes
from staffwise.llm.storage import ship_package

#: Phrases that name a licence wherever their words stand together.
PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]

#: Opening sentences of common licences and of the notices that refer to them.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
             "General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("lgpl", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
             "General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
            "not distributed with this file, You can obtain one at"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("all-rights-reserved", "All rights reserved."),
    ("public-domain", "This work has been released into the public domain by its author"),
]

#: A word is a run of digits, Latin letters and bytes beyond ASCII.
BETWEEN_WORDS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

#: Run lengths in words: phrases have as few as two words, notices are matched by longer runs.
PHRASE_RUN, NOTICE_RUN = 2, 3

#: A span may gain or lose so many words between two matching runs, and must match this share of the notice's runs.
MOST_SHIFT, LEAST_SHARE = 8, 0.6


def _runs(text: str, length: int) -> np.ndarray:
    data, ends = next(chunks(pa.array([text])))
    return runs_of_words(word_hashes(data, ends, BETWEEN_WORDS)[0], length).view(np.int64)


def template_positions(spark: SparkSession, phrases: list, notices: list) -> DataFrame:
    """One row for each word run of each template."""
    rows = [(int(run), length, number, label, exact, at, len(runs))
            for number, (label, text, length, exact) in enumerate(
                [(*x, PHRASE_RUN, True) for x in phrases] + [(*x, NOTICE_RUN, False) for x in notices])
            for runs in [_runs(text, length)] for at, run in enumerate(runs)]
    return spark.createDataFrame(rows, "run long, run_length int, template int, label string, exact boolean, at int, runs int")


def word_runs(docs: DataFrame) -> DataFrame:
    """Per document its number of words and the hash of each run of words, by run length."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for data, ends in chunks(batch.column(1)):
                words, counts = word_hashes(data, ends, BETWEEN_WORDS)
                ids, out = batch.column(0).slice(at, len(ends) - 1), []
                for length in (PHRASE_RUN, NOTICE_RUN):
                    runs = runs_of_words(words, length).view(np.int64)
                    # A run that reaches into the next text belongs to neither.
                    whole = [runs[a:max(a, b - length + 1)] for a, b in zip(counts[:-1], counts[1:])]
                    bounds = np.cumsum([0] + [len(x) for x in whole])
                    out.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(whole))))
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(counts)), *out], names=["doc_id", "n_words", "short", "long"])
                at += len(ids)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        hashes, "doc_id long, n_words long, short array<long>, long array<long>")


def most_in_order(matches: list[tuple[int, int]], runs: int) -> int:
    """How many of a notice's ``runs`` a text has one after another, with at most ``MOST_SHIFT`` words gained or lost between two.

    ``matches`` are pairs of places, in the text and in the notice, sorted.
    """
    best, recent = 0, deque()
    for place, at in matches:
        while recent and recent[0][0] < place - runs - MOST_SHIFT:
            recent.popleft()
        length = 1 + max((n for p, a, n in recent if p < place and a < at and abs(place - at - p + a) <= MOST_SHIFT), default=0)
        recent.append((place, at, length))
        best = max(best, length)
        if best == runs:
            break
    return best


def scan_licenses(docs: DataFrame, phrases: list | None = None, notices: list | None = None) -> DataFrame:
    """Licence labels of each text of ``docs`` (doc_id, text; null is empty).

    Returns doc_id, n_words, n_base (places of ``phrases``), first_word and last_word
    (smallest and largest start of these places), base_labels (of phrases), labels (of
    notices too) and score: 1 with a phrase, else the largest matched share of a
    notice, 0 without any. Upper and lower case of A-Z are alike. Rows that share an
    id, or have none, are each returned with the places found in any of them.
    """
    spark = docs.sparkSession
    ship_package(spark)
    templates = template_positions(spark, PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)
    runs = word_runs(docs)
    matches = [runs.select("doc_id", F.posexplode(column).alias("place", "run"))
               .join(F.broadcast(templates.filter(F.col("run_length") == length)), "run")  # a few hundred rows
               for column, length in (("short", PHRASE_RUN), ("long", NOTICE_RUN))]
    template = ["doc_id", "template", "label", "exact", "runs"]
    votes = (matches[0].union(matches[1]).withColumn("diagonal", F.col("place") - F.col("at"))
             .groupBy(*template, "diagonal").agg(F.collect_set("at").alias("ats")))

    @F.arrow_udf("int")
    def in_order(matches: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.array([found and most_in_order([(x["place"], x["at"]) for x in found], n)
                         for found, n in zip(matches.to_pylist(), runs.to_pylist())], pa.int32())

    # Phrases must match on one diagonal; a notice's neighbouring diagonals make one span.
    order = Window.partitionBy(*template).orderBy("diagonal")
    starts = F.coalesce(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > MOST_SHIFT), F.lit(True))
    places = F.transform("ats", lambda at: F.struct((F.col("diagonal") + at).alias("place"), at.alias("at")))
    enough = F.when(F.col("exact"), F.col("votes") == F.col("runs")).otherwise(F.col("votes") >= LEAST_SHARE * F.col("runs"))
    spans = (votes.withColumn("starts", starts.cast("int")).withColumn("span", F.sum("starts").over(order))
             .groupBy(*template, "span").agg(F.min("diagonal").alias("start"), F.count("*").alias("diagonals"), F.flatten(F.collect_list(places)).alias("matches"))
             .withColumn("votes", F.size(F.array_distinct("matches.at"))).filter(enough)
             # What lies on one diagonal is in order.
             .withColumn("ordered", in_order(F.when(F.col("diagonals") > 1, F.array_sort("matches")), "runs"))
             .withColumn("votes", F.coalesce("ordered", "votes")).filter(enough)
             .withColumn("share", F.col("votes") / F.col("runs")))
    # Notices that begin at the same place are one passage, which the closest of them names.
    passage = Window.partitionBy("doc_id", "exact").orderBy("start").rangeBetween(-MOST_SHIFT, MOST_SHIFT)
    spans = spans.withColumn("closest", F.max("share").over(passage)).filter(F.col("exact") | (F.col("share") == F.col("closest")))
    phrase = F.when(F.col("exact"), F.col("start").cast("long"))
    join = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    found = spans.groupBy(F.col("doc_id").alias("id")).agg(
        F.count(phrase).alias("n_base"), F.min(phrase).alias("first_word"), F.max(phrase).alias("last_word"),
        join(F.when(F.col("exact"), F.col("label"))).alias("base_labels"), join("label").alias("labels"), F.max("share").alias("score"))
    counts = runs.select("doc_id", "n_words")
    return counts.join(found, counts["doc_id"].eqNullSafe(found["id"]), "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
