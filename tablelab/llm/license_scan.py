"""Find license notices in documents.

Texts become sequences of five-word shingle hashes.  Overlapping windows slide
over them one shingle at a time, and the least and the greatest hash of a
window are its two MinHash bands.  License templates are cut into windows of
the same lengths, so a copied stretch gives equal bands for certain, and one
with a few changed words still gives equal bands in most windows: at a Jaccard
index of 0.67 one window matches in a band with probability 0.89, and two
windows with 0.99.  Every retrieved place is verified by the exact share of
the template's shingles that it contains.

Everything runs on DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Mapping
from string import punctuation

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.sources.tables import read_table

WORDS = 5
WINDOWS = (1, 3, 8)

# Notices by which texts commonly name their license.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "MIT": "Released under the MIT License.",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}


def normalised(line: Column) -> Column:
    """Lower case, without ASCII punctuation and outer spaces."""
    return F.trim(F.translate(F.lower(line), punctuation, ""))


def shingle_hashes(text: Column) -> Column:
    """Hashes of all five-word shingles in order; none for a text under five words."""
    words = F.split(F.regexp_replace(normalised(F.coalesce(text, F.lit(""))), r"\s+", " "), " ")
    return F.transform(words, lambda w: F.xxhash64(w))


def _shingled(rows: DataFrame) -> DataFrame:
    """Replace ``hashes`` of words by those of shingles, and drop rows without one."""
    whole = rows.where(F.size("hashes") >= WORDS)
    places = F.sequence(F.lit(0), F.size("hashes") - WORDS)
    return whole.withColumn("hashes", F.transform(places, lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WORDS)])))


def _bands(at: Column, sizes: tuple[int, ...]) -> Column:
    """Bands of the windows that start at a place, as (size, band, value)."""
    found = []
    for size in sizes:
        window = F.slice("hashes", at + 1, F.lit(size))
        full = at + size <= F.size("hashes")
        for band, value in enumerate((F.array_min(window), F.array_max(window))[: 1 if size == 1 else 2]):
            found.append(F.when(full, F.xxhash64(F.lit(2 * size + band), value)))
    return F.array(*found)


def scan_licenses(documents: DataFrame, notices: Mapping[str, str] = NOTICES, *, key: str = "doc_id", containment: float = 0.8) -> DataFrame:
    """One row per document and license found: key, license, best share and
    the number of words before the first place with that share.

    A place counts when it contains at least ``containment`` of the notice's
    shingles.  Case, line breaks and punctuation do not matter.  Notices need
    five words.  Null, empty and shorter texts give no row, repeated rows are
    merged by their key.
    """
    spark = documents.sparkSession
    given = spark.createDataFrame(sorted(notices.items()), "license string, text string")
    known = _shingled(given.select("license", shingle_hashes(F.col("text")).alias("hashes")))
    # The longest window that fits, side by side over the notice.
    fitting = F.array_max(F.filter(F.array(*[F.lit(w) for w in WINDOWS]), lambda w: w <= F.size("hashes")))
    cut = known.withColumn("window", fitting).withColumn("offset", F.explode(F.expr("sequence(0, size(hashes) - window, window)")))
    anchors = None
    for size in WINDOWS:
        part = cut.where(F.col("window") == size).select(
            "license", F.col("hashes").alias("notice"), "offset", F.explode(_bands(F.col("offset"), (size,))).alias("band")
        )
        anchors = part if anchors is None else anchors.unionByName(part)

    texts = _shingled(documents.select(F.col(key).alias("key"), shingle_hashes(F.col("text")).alias("hashes")))
    windows = texts.select("key", "hashes", F.explode(F.sequence(F.lit(0), F.size("hashes") - 1)).alias("at"))
    windows = windows.select("key", "hashes", "at", F.explode(_bands(F.col("at"), WINDOWS)).alias("band"))
    # The notices are an argument, so what is broadcast does not grow with the documents.
    found = windows.join(F.broadcast(anchors), "band").withColumn("start", F.greatest(F.lit(0), F.col("at") - F.col("offset")))
    place = F.slice("hashes", F.col("start") + 1, F.size("notice"))
    share = F.size(F.array_intersect("notice", place)) / F.size(F.array_distinct("notice"))
    found = found.select("key", "license", "start", share.alias("share")).where(F.col("share") >= containment)
    return found.groupBy(F.col("key").alias(key), "license").agg(
        F.max("share").alias("share"), F.max_by("start", F.struct("share", -F.col("start"))).alias("first_word")
    )


def license_notices_query(spark: SparkSession, root: str) -> DataFrame:
    """License notices in every document."""
    return scan_licenses(read_table(spark, root, "documents"))
