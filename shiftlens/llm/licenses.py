"""Licence notices in texts: MinHash bands over text windows, then exact containment.

A notice of some length can start anywhere, so a text is cut into windows a little
longer than it that overlap enough for one of them to hold it whole. That window and
the notice share at least half their shingles, and one of their MinHash bands agrees
with a probability of at least 1 - 2**-BANDS. Windows retrieved so are then compared
with the notice shingle by shingle. Everything is a DataFrame expression.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS = 5
BANDS = 14
CONTAINED = 0.8

#: Notices and headers of common licences, by SPDX identifier. Versions and variants differ in few
#: words, so each notice is cut such that these words are in more than a fifth of its shingles.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Distributed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("BSD-2-Clause OR BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-2-Clause", "other materials provided with the distribution. This software is provided by the copyright holders and contributors"),
    ("BSD-2-Clause", "under the BSD 2-Clause License"),
    ("BSD-3-Clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("BSD-3-Clause", "under the BSD 3-Clause License"),
    ("ISC", "with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", "Released under the ISC License."),
    ("0BSD", "with or without fee is hereby granted. The software is provided \"as is\" and the author disclaims all warranties"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("BSL-1.0", "under the Boost Software License, Version 1.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"),
    ("EPL-2.0", "the Eclipse Public License, version 2.0"),
    ("EPL-2.0", "the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "Eclipse Public License v. 2.0"),
    ("GPL-2.0-or-later", "the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or"),
    ("GPL-2.0-only", "under the GNU General Public License, version 2"),
    ("GPL-2.0-only", "the GNU General Public License v2.0"),
    ("GPL-2.0-only", "GNU General Public License version 2 as published"),
    ("GPL-3.0-or-later", "the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or"),
    ("GPL-3.0-only", "under the GNU General Public License, version 3"),
    ("GPL-3.0-only", "the GNU General Public License v3.0"),
    ("GPL-3.0-only", "GNU General Public License version 3 as published"),
    ("LGPL-2.1-or-later", "the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or"),
    ("LGPL-2.1-only", "GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0-or-later", "the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or"),
    ("LGPL-3.0-only", "GNU Lesser General Public License, version 3"),
    ("AGPL-3.0-or-later", "the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or"),
    ("AGPL-3.0-only", "GNU Affero General Public License, version 3"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "CC0 1.0 Universal (CC0 1.0) Public Domain Dedication"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    ("CC-BY-ND-4.0", "Creative Commons Attribution-NoDerivatives 4.0 International"),
    ("CC-BY-NC-SA-4.0", "Attribution-NonCommercial-ShareAlike 4.0 International"),
    ("CC-BY-NC-ND-4.0", "Attribution-NonCommercial-NoDerivatives 4.0 International"),
    ("CC-BY-3.0", "Creative Commons Attribution 3.0 Unported"),
    ("CC-BY-SA-3.0", "Creative Commons Attribution-ShareAlike 3.0 Unported"),
]


def notices(spark: SparkSession) -> DataFrame:
    """The built-in notices as ``license`` and ``notice``."""
    return spark.createDataFrame(NOTICES, "license string, notice string")


def _words(text: str) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _hashes(words: str) -> Column:
    """A hash for each shingle of an array column of at least ``WORDS`` words."""
    return F.expr(f"transform(sequence(1, size({words}) - {WORDS - 1}), i -> xxhash64(slice({words}, i, {WORDS})))")


def _bands(shingles: str) -> Column:
    return F.expr(f"transform(sequence(1, {BANDS}), b -> named_struct('band', b, 'least', array_min(transform({shingles}, s -> xxhash64(s, b)))))")


def _telling_words(notices: list[list[str]]) -> list[str]:
    """Words of which every text with a notice has one.

    A text without them lacks more of each notice's shingles than a find may lack.
    Long words that many notices share come first.
    """
    shared = Counter(word for words in notices for word in set(words))
    telling: list[str] = []
    for words in notices:
        every = {tuple(words[i : i + WORDS]) for i in range(len(words) - WORDS + 1)}
        left = {s for s in every if not any(known in word for word in s for known in telling)}
        while len(left) / len(every) >= CONTAINED:
            best = max({word for s in left for word in s}, key=lambda word: (min(len(word), 7), shared[word], word))
            telling.append(best)
            left = {s for s in left if not any(best in word for word in s)}
    return telling


def scan_licenses(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """``doc_id``, ``license``, ``notice``, ``first_word`` (from 0) and ``contained`` for each notice found in a text.

    ``templates`` has ``license`` and ``notice``, each of at least five words; shorter ones
    can't be found. A notice counts from ``CONTAINED`` of its shingles on, at the window
    that holds most. Texts that are NULL, empty or without a notice have no row.
    """
    templates = templates.where("notice IS NOT NULL").distinct().withColumn("words", _words("notice")).where(F.size("words") >= WORDS)
    templates = templates.select("license", "notice", "words", F.size("words").alias("n"), F.array_distinct(_hashes("words")).alias("wanted"))
    given = templates.select("words", "n", "wanted").orderBy("n", "words").collect()  # a row for each notice
    if not given:
        return docs.sparkSession.createDataFrame([], docs.select("doc_id").schema.add("license", "string").add("notice", "string").add("first_word", "integer").add("contained", "double"))
    told = reduce(or_, [F.lower("text").contains(word) for word in _telling_words([row.words for row in given])])
    texts = docs.select("doc_id", "text").where(told).select("doc_id", _words("text").alias("words")).where(F.size("words") >= WORDS).select("doc_id", _hashes("words").alias("shingles"))
    # only windows with a shingle of some notice can hold one
    wanted = ", ".join(f"{h}L" for h in sorted({h for row in given for h in row.wanted}))
    texts = texts.select("doc_id", "shingles", F.expr(f"filter(transform(shingles, (s, i) -> if(s IN ({wanted}), i, -1)), i -> i >= 0)").alias("places"))
    steps = {n: math.ceil((n - WORDS + 2) / 2) for n in sorted({row.n for row in given})}
    sizes = F.explode(F.expr("array(" + ", ".join(f"named_struct('n', {n}, 'step', {step}, 'held', {n - WORDS + step})" for n, step in steps.items()) + ")"))
    texts = texts.select("doc_id", "shingles", "places", sizes.alias("w")).select("doc_id", "shingles", "places", "w.*")
    starts = "array_distinct(flatten(transform(places, p -> sequence(greatest(0, int((p - held + step) div step)), int(p div step)))))"
    starts = texts.select("doc_id", "n", F.expr(f"transform({starts}, i -> named_struct('first_word', i * step, 'shingles', slice(shingles, i * step + 1, held)))").alias("windows"))
    cut = starts.select("doc_id", "n", F.explode("windows").alias("w")).select("doc_id", "n", "w.*")
    banded = cut.select("doc_id", "n", "first_word", "shingles", F.explode(_bands("shingles")).alias("b")).select("doc_id", "n", "first_word", "shingles", "b.*")
    keys = templates.select("license", "notice", "n", "wanted", F.explode(_bands("wanted")).alias("b")).select("license", "notice", "n", "wanted", "b.*")
    met = banded.join(F.broadcast(keys), ["n", "band", "least"])  # a line for each notice and band
    share = F.size(F.array_intersect("shingles", "wanted")) / F.size("wanted")
    found = met.select("doc_id", "license", "notice", "first_word", share.alias("contained")).where(F.col("contained") >= CONTAINED)
    best = found.groupBy("doc_id", "license", "notice").agg(F.max(F.struct("contained", (-F.col("first_word")).alias("at"))).alias("best"))
    return best.select("doc_id", "license", "notice", (-F.col("best.at")).alias("first_word"), "best.contained")
