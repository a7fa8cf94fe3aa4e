"""License notices in documents, found by diagonal voting over word pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.common import ascii_lower, let

#: Phrases that name a license by themselves.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

#: Notices by label, as their publishers word them.
NOTICES = (
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
               "with the License. You may obtain a copy of the License at"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation"),
    ("gpl-3.0", "GNU General Public License, version 3"),
    ("gpl-2.0", "GNU General Public License, version 2"),
    ("lgpl", "GNU Lesser General Public License"),
    ("agpl", "GNU Affero General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc-by-4.0", "Licensed under CC BY 4.0"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-4.0", "Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa-4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
)

#: Pairs of these words are so common that they carry no vote.
WEAK = "a an and any for in is it of on or the this to with by you may not are be".split()

#: Everything but letters, digits and non-ASCII characters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Notices with fewer pairs must match whole: one word may name another license.
WHOLE = 10

#: Stands for "this document exists" among the pair hashes.
PRESENT = -1


def license_words(text: Column) -> Column:
    return F.array_remove(F.split(F.regexp_replace(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS, " "), " "), "")


def word_pairs(words: Column) -> Column:
    """(pair, place) of every two neighbouring words; pair is a 64-bit hash."""
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return let(hashed, lambda h: F.transform(
        F.when(F.size(h) > 1, F.slice(h, 2, F.greatest(F.size(h) - 1, F.lit(0)))).otherwise(F.array().cast("array<bigint>")),
        lambda after, i: F.struct(F.xxhash64(F.get(h, i), after).alias("pair"), i.alias("place")),
    ))


def templates(docs: DataFrame) -> DataFrame:
    """(pair, at, template, pairs, label, phrase): the word pairs of all phrases and notices, a few hundred rows."""
    texts = [(i, label, phrase, i < len(PHRASES)) for i, (label, phrase) in enumerate([*PHRASES.items(), *NOTICES])]
    table = docs.sparkSession.createDataFrame(texts, "template int, label string, text string, phrase boolean")
    words = table.withColumn("words", license_words(F.col("text")))
    pairs = words.select("template", "label", "phrase", "words", F.explode(word_pairs(F.col("words"))).alias("p"))
    first, second = F.get("words", F.col("p.place")), F.get("words", F.col("p.place") + 1)
    voting = pairs.where(F.col("phrase") | ~(first.isin(WEAK) & second.isin(WEAK)))
    voting = voting.select(F.col("p.pair").alias("pair"), F.col("p.place").alias("at"), "template", "label", "phrase")
    sizes = voting.groupBy("template").agg(F.count("*").alias("pairs"))
    present = docs.sparkSession.range(1).select(
        F.lit(PRESENT).cast("long").alias("pair"), F.lit(0).alias("at"), F.lit(-1).alias("template"),
        F.lit(None).cast("string").alias("label"), F.lit(False).alias("phrase"), F.lit(1).cast("long").alias("pairs"),
    )
    return voting.join(sizes, "template").select("pair", "at", "template", "label", "phrase", "pairs").union(present)


def in_order(hits: Column) -> Column:
    """The most hits (place in the document, minus place in the template) that follow each other in both."""
    longest = F.aggregate(  # for each template place, the longest chain that ends there or before
        F.sort_array(hits), F.array_repeat(F.lit(0), F.array_max(F.transform(hits, lambda h: -h["back"])) + 1),
        lambda chains, h: let(
            F.when(h["back"] == 0, 1).otherwise(F.get(chains, -h["back"] - 1) + 1),
            lambda n: F.transform(chains, lambda x, i: F.when(i >= -h["back"], F.greatest(x, n)).otherwise(x)),
        ),
    )
    return F.array_max(longest)


def scan_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_coverage: float = 0.8, max_shift: int = 3
) -> DataFrame:
    """One row per document: places of license phrases, and labels of all notices found.

    Every pair of neighbouring words is joined with its places in the templates. Matches
    vote for their diagonal, the place in the document minus the place in the template.
    A phrase or a notice of under ``WHOLE`` pairs counts if one diagonal holds all its pairs.
    For longer notices, diagonals at most ``max_shift`` apart are one span, so that a word
    more or less doesn't break it; a span counts if at least ``min_coverage`` of the
    template's pairs stand in it in the template's order, each counted once. score is the best share over all templates, 0 if none counts.
    Columns: n_words, n_base (places of phrases), first_word and last_word (their smallest
    and largest start, else null), base_labels and labels (sorted, joined by commas).
    Null texts count as empty; repeated rows are scanned one by one.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), license_words(F.col(text_col)).alias("words"))
    itself = F.array(F.struct(F.lit(PRESENT).cast("long").alias("pair"), F.lit(0).alias("place")))
    pairs = rows.select("row", "id", F.size("words").cast("long").alias("n_words"), F.explode(F.concat(itself, word_pairs(F.col("words")))).alias("p"))
    # the templates are fixed texts, so their table never grows
    matches = pairs.select("row", "id", "n_words", "p.*").join(F.broadcast(templates(docs)), "pair")
    key = ["row", "id", "n_words", "template", "label", "phrase", "pairs"]
    matches = matches.withColumn("diagonal", F.col("place") - F.col("at"))

    # a phrase or short notice stands wherever one diagonal holds all its pairs; a longer notice's diagonals may shift
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    whole = F.col("phrase") | (F.col("pairs") < WHOLE)
    step = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order), F.lit(max_shift + 1))
    apart = step > F.when(whole, 0).otherwise(max_shift)
    hit = F.struct("place", (-F.col("at")).alias("back"))
    spans = matches.withColumn("span", F.sum(apart.cast("int")).over(order)).groupBy(*key, "span").agg(
        F.count("*").alias("votes"), F.min("diagonal").alias("start"), F.collect_list(F.when(~whole, hit)).alias("hits")
    )
    # repeated pairs vote more than once, so the words of a shifted span are compared in their order
    enough = F.col("votes") >= min_coverage * F.col("pairs")
    spans = spans.withColumn("votes", F.when(whole, F.col("votes")).when(enough, in_order(F.col("hits"))).otherwise(0))
    share = F.col("votes") / F.col("pairs")
    found = (F.col("template") >= 0) & (share >= F.when(whole, 1.0).otherwise(min_coverage))
    base = found & F.col("phrase")
    joined = lambda which: F.array_join(F.sort_array(F.collect_set(F.when(which, F.col("label")))), ",")
    return spans.groupBy("row", "id", "n_words").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(found).alias("labels"),
        F.coalesce(F.max(F.when(found, share)), F.lit(0.0)).alias("score"),
    ).withColumnRenamed("id", id_col).drop("row")
