"""Licence of every file: from its own notice, else from the nearest directory above.

Notices are found by TF-IDF cosine between the sentences of a file and licence
templates.  Files with a licence file's name speak for their directory, and
files without a notice inherit from the closest such directory above them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocktally.llm.staging import staged

# Characteristic sentences of common licences: notices used in file headers, and lines of the full texts.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
        "Apache License Version 2.0, January 2004",
    ),
    "MIT": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    ),
    "GPL-3.0": (
        "Licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ),
    "GPL-2.0": (
        "Licensed under the GNU General Public License, version 2",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation",
    ),
    "LGPL-2.0": (
        "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    ),
    "LGPL-2.1": (
        "Licensed under the GNU Lesser General Public License, version 2.1",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    ),
    "LGPL-3.0": (
        "Licensed under the GNU Lesser General Public License, version 3",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version",
    ),
    "AGPL-3.0": (
        "Licensed under the GNU Affero General Public License, version 3",
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version",
    ),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License", "BSD 2-Clause License"),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License",
        "BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "ISC": (
        "Licensed under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0",),
    "Zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain",),
    "CC0-1.0": ("Creative Commons CC0 1.0 Universal",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
}
# Names, without ending and in lower case, of files that state the licence of their directory.
LICENCE_FILES = ("license", "licence", "copying", "unlicense")
COSINE = 0.7
SENTENCE_END = r"[\r\n]+|(?<=[.!?;])[ \t]+"
# The same for sentences wrapped over lines: they end at a full stop or at a line without letters and digits.
WRAPPED_SENTENCE_END = r"(?<=[.!?])\s++(?![0-9])|(?>\r\n?|\n)[^A-Za-z0-9\r\n]*+[\r\n]"


def default_templates(spark: SparkSession) -> DataFrame:
    """``licence, text``, one row per template."""
    rows = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    return spark.createDataFrame(rows, "licence string, text string")


def _terms(text: str) -> Column:
    return F.expr(f"array_remove(split(lower({text}), '[^a-z0-9.]+|[.](?![0-9])'), '')")


def _term_rarity(files: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``term, rarity`` of each template term by the number of files that use it."""
    spark, total = files.sparkSession, files.count()
    uses = (
        files.select(F.explode(F.array_intersect(_terms("text"), F.array(*map(F.lit, vocabulary)))).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("files"))
    )
    return spark.createDataFrame([(term,) for term in vocabulary], "term string").join(
        uses, "term", "left"
    ).select("term", F.log((total + 2) / (F.coalesce("files", F.lit(0)) + 1)).alias("rarity"))


def _vectors(texts: DataFrame, rarity: DataFrame, rarest: float) -> DataFrame:
    """``*, term, share``: unit TF-IDF vectors of rows with ``terms``; unknown terms weigh as the rarest."""
    keys = [c for c in texts.columns if c != "terms"]
    weights = (
        texts.select(*keys, F.explode("terms").alias("term"))
        .groupBy(*keys, "term")
        .agg(F.count("*").alias("n"))
        .join(F.broadcast(rarity), "term", "left")
        .withColumn("weight", F.col("n") * F.coalesce("rarity", F.lit(rarest)))
    )
    length = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy(*keys)))
    return weights.select(*keys, "term", (F.col("weight") / length).alias("share"))


def notices(files: DataFrame, templates: DataFrame) -> DataFrame:
    """``id, licence, score`` of the best notice in each file of ``id, text`` that has one.

    Sentences are compared line by line and, as notices are often wrapped, also
    whole.  A sentence matches the template with the highest cosine of 0.7 or
    more; ties go to the licence first in the alphabet.
    """
    phrases = staged(
        templates.select("licence", F.lower("text").alias("template"), _terms("text").alias("terms"))
        .where("licence is not null and size(terms) > 0")
        .distinct(),
        "licence-templates",
    )
    vocabulary = sorted(r[0] for r in phrases.select(F.explode("terms")).distinct().collect())
    if not vocabulary:
        return files.select("id", F.lit("").alias("licence"), F.lit(0.0).alias("score")).where("false")
    rarity = staged(_term_rarity(files, vocabulary), "term-rarity")
    rarest = rarity.agg(F.max("rarity")).first()[0]
    vectors = staged(_vectors(phrases, rarity, rarest), "template-vectors")

    # The lightest terms of a template together stay below the cosine, so a
    # matching sentence holds at least one of the others.
    lightest = Window.partitionBy("licence", "template").orderBy("share", "term")
    heavy = vectors.withColumn("reached", F.sqrt(F.sum(F.col("share") ** 2).over(lightest)))
    heavy = [r[0] for r in heavy.where(F.col("reached") >= COSINE - 1e-9).select("term").distinct().collect()]
    sentences = (
        files.select(
            "id",
            F.explode(F.concat(F.split("text", SENTENCE_END), F.split("text", WRAPPED_SENTENCE_END))).alias("sentence"),
        )
        .select("id", _terms("sentence").alias("terms"))
        .where(F.arrays_overlap("terms", F.array(*map(F.lit, heavy))))
        .select("id", F.array_join("terms", " ").alias("sentence"))
        .distinct()
    )
    sentences = staged(sentences, "notice-sentences")
    # Each distinct sentence is compared once, however many files share it.
    distinct = sentences.select("sentence").distinct().withColumn("terms", F.split("sentence", " "))
    scores = (
        _vectors(distinct, rarity, rarest)
        .join(F.broadcast(vectors.withColumnRenamed("share", "template_share")), "term")
        .groupBy("sentence", "licence", "template")
        .agg(F.round(F.sum(F.col("share") * F.col("template_share")), 6).alias("score"))
        .where(F.col("score") >= COSINE)
    )
    rank = F.struct(-F.col("score"), "licence")
    best = scores.groupBy("sentence").agg(F.min_by("licence", rank).alias("licence"), F.max("score").alias("score"))
    return (
        sentences.join(best, "sentence")
        .groupBy("id")
        .agg(F.min_by("licence", rank).alias("licence"), F.max("score").alias("score"))
    )


def file_licences(
    files: DataFrame, templates: DataFrame, id_col: str = "doc_id", path_col: str = "path",
    text_col: str = "text",
) -> DataFrame:
    """Licence of each file with where it comes from.

    Returns one row per input row: the id, ``path``, ``licence``, ``score`` of
    the file's own notice and ``origin``: ``notice``, ``directory`` or null for
    files without any licence.  A file inherits from the nearest directory at
    or above its own that holds a licence file with a notice; of several, the
    first path in order speaks.  Null and empty texts have no notice, files
    without a path inherit nothing, rows that repeat an id share their notices,
    and other columns are ignored.
    """
    files = files.select(
        F.col(id_col).alias("id"), F.col(path_col).alias("path"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    found = staged(notices(files.select("id", "text"), templates), "licence-notices")
    placed = files.select(
        "id", "path", F.regexp_extract(F.coalesce("path", F.lit("")), "^(.*)/[^/]*$", 1).alias("directory")
    )
    name = F.lower(F.regexp_extract("path", r"([^/.]*)[^/]*$", 1))
    stated = (
        placed.where(name.isin(*LICENCE_FILES))
        .join(found, "id")
        .groupBy("directory")
        .agg(F.min_by("licence", F.struct("path", "licence")).alias("inherited"))
    )
    # Every directory with each of its ancestors, the root "" included.
    steps = F.split("directory", "/")
    above = placed.select("directory").distinct().select(
        "directory",
        F.explode(F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/")))
        .alias("ancestor"),
    )
    nearest = (
        above.join(stated.withColumnRenamed("directory", "ancestor"), "ancestor")
        .groupBy("directory")
        .agg(F.max_by("inherited", F.length("ancestor")).alias("inherited"))
    )
    origin = F.when(F.col("licence").isNotNull(), "notice").when(F.col("inherited").isNotNull(), "directory")
    return (
        placed.join(found, "id", "left")
        .join(nearest, "directory", "left")
        .withColumn("inherited", F.when(F.col("path").isNotNull(), F.col("inherited")))
        .select(
            F.col("id").alias(id_col), "path", F.coalesce("licence", "inherited").alias("licence"),
            "score", origin.alias("origin"),
        )
    )
