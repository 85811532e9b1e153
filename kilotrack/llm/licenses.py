"""Find licence notices in documents by the word pairs that they share with known notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Common licence notices, as people put them in files and pages.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("all rights reserved", "All rights reserved."),
]

MIN_PERCENT = 80


def words(text: Column) -> Column:
    """Words of letters and digits in lower case, between a mark for the start and one for the end."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")
    return F.array_remove(F.split(F.concat(F.lit("^ "), plain, F.lit(" $")), " ", -1), "")


def word_pairs(column: str) -> Column:
    """Distinct pairs of neighbouring words of a column of words."""
    return F.array_distinct(F.array_compact(F.zip_with(column, F.slice(column, F.lit(2), F.size(column)), lambda a, b: F.concat(a, F.lit(" "), b))))


def notice_sizes(spark: SparkSession, notices: list[tuple[str, str]] = NOTICES, min_percent: int = MIN_PERCENT) -> DataFrame:
    """(license, pairs, n_pairs, size) of the notices, a row for each number of pairs that a text may have to reach ``min_percent`` with them.

    Two sets of n and m pairs share at most the smaller of them, so their Dice
    coefficient reaches t only if m lies between n t / (2 - t) and n (2 - t) / t.
    """
    known = spark.range(1).select(F.explode(F.array(*[F.struct(F.lit(name).alias("license"), F.lit(text).alias("text")) for name, text in notices])).alias("n")).select("n.license", words(F.col("n.text")).alias("words")).select("license", word_pairs("words").alias("pairs"))
    n, far = F.size("pairs"), 200 - min_percent
    known = known.withColumns({"n_pairs": n, "least": F.ceil(n * min_percent / far).cast("int"), "most": F.floor(n * far / min_percent).cast("int")})
    return known.withColumn("size", F.explode(F.sequence("least", "most"))).drop("least", "most")


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, min_percent: int = MIN_PERCENT, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, license, similarity, n_places) for each document and licence with a notice in the document's text.

    Each line, and each paragraph of several lines, is compared with the
    notices of about its size, and the most similar one counts: similarity is the
    Dice coefficient of their distinct word pairs, at least ``min_percent``
    hundredths. A licence's best place in the document gives its similarity;
    n_places says how many there are. Notices are a small fixed
    list, so the lines aren't shuffled before they have matched.

    Null and empty texts have no licence. Rows with equal ids count as one
    document; null ids are one document too. Other columns are left out.
    """
    sizes = notice_sizes(docs.sparkSession, notices, min_percent)
    text = F.col(text_column)
    paragraphs = F.filter(F.split(text, r"\n\s*\n", -1), lambda p: p.contains("\n"))
    places = docs.select(F.col(id_column).alias("id"), F.posexplode(F.concat(F.split(text, "\n", -1), paragraphs)).alias("place", "text")).where(F.trim("text") != "")
    places = places.select("id", "place", words(F.col("text")).alias("words")).select("id", "place", word_pairs("words").alias("found")).withColumn("size", F.size("found"))
    alike = places.join(F.broadcast(sizes), "size").withColumn("similarity", 2 * F.size(F.array_intersect("found", "pairs")) / (F.col("size") + F.col("n_pairs")))
    alike = alike.where(F.col("similarity") * 100 >= min_percent)
    best = alike.groupBy("id", "place", "found").agg(F.max(F.struct("similarity", "license")).alias("best")).select("id", "best.*")
    return best.groupBy(F.col("id").alias(id_column), "license").agg(F.max("similarity").alias("similarity"), F.count(F.lit(1)).alias("n_places"))
