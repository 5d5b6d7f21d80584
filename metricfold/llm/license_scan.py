"""Licence notices in texts: exact phrases, and blocks that hold most of a known notice.

A notice is the set of its neighbouring word pairs.  A block of text matches it
if it holds at least a given share of them (containment).  The pairs are
ordered by how many texts of the collection hold them, the rarest first, which
leaves few blocks to compare: a block that holds enough of a notice shares one of
the notice's first pairs with it (prefix), has enough pairs at all (length), and
enough of them behind the first shared one (position).  What passes these filters
is compared exactly.

Only pairs that occur in some notice can be shared, so no others leave the tasks
that read the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricfold.llm.plain_words import split_words
from metricfold.llm.tables import staged, text_blocks

#: Phrases that name a licence by themselves.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Notices by which projects state their licence, by label.
NOTICES = {
    "agpl-notice": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
                    "General Public License as published by the Free Software Foundation"],
    "apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "You may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met",
            "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "gpl-notice": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                   "Public License as published by the Free Software Foundation",
                   "This work is licensed under the GNU General Public License, version 3"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "lgpl-notice": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
                    "General Public License as published by the Free Software Foundation"],
    "mit": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files"],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "public-domain": ["This is free and unencumbered software released into the public domain"],
}


def _word_lists(texts: list[str]) -> list[list[str]]:
    words = split_words(pa.array(texts, pa.string()))
    names = words.distinct.to_pylist()
    return [[names[c] for c in words.codes[a:b]] for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]


def find_hits(docs: DataFrame, phrases: Mapping[str, str], pairs: list[tuple[str, str]]) -> DataFrame:
    """``docs`` without its text, with what one reading of the texts finds.

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` of
    the phrases; and ``hits``, the word at which each listed pair starts and the
    pair's place in the list.
    """
    vocabulary = sorted({w for pair in pairs for w in pair} | {w for p in _word_lists(list(phrases)) for w in p})
    place = {w: k for k, w in enumerate(vocabulary)}
    known = [([place[w] for w in p], label) for p, label in zip(_word_lists(list(phrases)), phrases.values(), strict=True)]
    codes = np.array([place[a] * len(vocabulary) + place[b] for a, b in pairs], np.int64)
    order = np.argsort(codes)
    kinds = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
             "base_labels": pa.list_(pa.string()), "hits": pa.list_(pa.struct([("at", pa.int32()), ("pair", pa.int32())]))}

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            split = split_words(batch.column("text"))
            word = pc.fill_null(pc.index_in(split.distinct, pa.array(vocabulary, pa.string())), -1).to_numpy(zero_copy_only=False)
            word, bounds = word.astype(np.int64)[split.codes], split.bounds
            text_of = lambda at: np.searchsorted(bounds, at, side="right") - 1
            found = [(np.zeros(0, np.int64), "")]
            for phrase, label in known:
                at = np.flatnonzero(split.runs(len(phrase)) & (word == phrase[0]))
                for k, w in enumerate(phrase[1:], 1):
                    at = at[word[at + k] == w]
                found.append((at, label))
            places = np.sort(np.concatenate([at for at, _ in found]))
            cuts = np.searchsorted(places, bounds)
            labels = [set() for _ in range(len(bounds) - 1)]
            for at, label in found:
                for text in np.unique(text_of(at)).tolist():
                    labels[text].add(label)
            at = np.flatnonzero(split.runs(2) & (word >= 0))
            at = at[word[at + 1] >= 0]
            pair = word[at] * len(vocabulary) + word[at + 1]
            slot = np.minimum(np.searchsorted(codes[order], pair), len(codes) - 1)
            hit = codes[order][slot] == pair if len(codes) else np.zeros(len(at), bool)
            at, pair = at[hit], order[slot[hit]]
            own = at - bounds[text_of(at)]
            hits = pa.ListArray.from_arrays(pa.array(np.searchsorted(at, bounds), pa.int32()), pa.StructArray.from_arrays(
                [pa.array(own, pa.int32()), pa.array(pair, pa.int32())], ["at", "pair"]))
            ends = [(int(places[a] - low), int(places[b - 1] - low)) if b > a else (None, None)
                    for a, b, low in zip(cuts[:-1], cuts[1:], bounds, strict=False)]
            columns = {"n_words": np.diff(bounds), "n_base": np.diff(cuts), "first_word": [a for a, _ in ends],
                       "last_word": [b for _, b in ends], "base_labels": [sorted(x) for x in labels], "hits": hits}
            kept = {name: batch.column(name) for name in batch.schema.names if name != "text"}
            yield pa.record_batch(kept | {name: pa.array(v, kinds[name]) if name != "hits" else v for name, v in columns.items()})

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    return docs.mapInArrow(search, ", ".join([*kept, "n_words long, n_base long, first_word long, last_word long, "
                                              "base_labels array<string>, hits array<struct<at:int,pair:int>>"]))


def text_blocks_of(hits: DataFrame, block_words: int, ranks: list[int]) -> DataFrame:
    """(row, block, tokens) of every block with a listed pair.

    A block has ``block_words`` words and starts in the middle of the one before
    it, so that any passage of up to half its length lies in one block.
    ``tokens`` are the block's distinct pairs, as sorted places in the global order.
    """
    half = F.lit(block_words // 2)
    hit = hits.select("row", F.inline("hits")).withColumn("token", F.get(F.array(*map(F.lit, ranks)), F.col("pair")))
    block = F.floor(F.col("at") / half)
    # A pair that starts at the last word of a block ends in the next one.
    both = F.when((block > 0) & (F.col("at") % half < half - 1), F.array(block - 1, block)).otherwise(F.array(block))
    return (hit.select("row", "token", F.explode(both).alias("block"))
            .groupBy("row", "block").agg(F.sort_array(F.collect_set("token")).alias("tokens")))


def containment_join(blocks: DataFrame, notices: list[tuple[str, list[int]]], containment: float) -> DataFrame:
    """(row, label, containment) of every block that holds enough of a notice's tokens.

    Tokens are numbered in the global order.  The notices are an argument, so
    their prefixes are few rows, which every task gets.
    """
    rows = []
    for label, tokens in notices:
        tokens = sorted(tokens)
        least = math.ceil(containment * len(tokens) - 1e-9)
        rows += [(tokens[k], k, len(tokens), least, label, tokens) for k in range(len(tokens) - least + 1)]
    prefixes = blocks.sparkSession.createDataFrame(
        rows, "token int, notice_at int, notice_size int, least int, label string, notice array<int>")
    size = F.size("tokens")
    long_enough = blocks.filter(size >= min((r[3] for r in rows), default=0))
    found = (long_enough.select("tokens", "row", F.posexplode("tokens").alias("at", "token"))
             .join(F.broadcast(prefixes), "token"))
    behind = F.least(size - F.col("at"), F.col("notice_size") - F.col("notice_at"))
    shared = F.size(F.array_intersect("tokens", "notice"))
    return (found.filter((size >= F.col("least")) & (behind >= F.col("least"))).filter(shared >= F.col("least"))
            .select("row", "label", (shared / F.col("notice_size")).alias("containment")))


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, list[str]] = NOTICES,
                  containment: float = 0.8) -> DataFrame:
    """Licence labels of every row of ``docs`` (doc_id, text).

    Returns doc_id, ``n_words``, ``n_base`` (places where a phrase stands),
    ``first_word`` and ``last_word`` (the first and last of them, counted in words
    from 0), ``base_labels`` (of the phrases), ``labels`` (of phrases and notices)
    and ``score``: 1 where a phrase stands, else the largest containment of a
    matching notice, else 0.  Null and empty texts hold nothing; repeated rows and
    null ids are kept as they are.
    """
    texts = [(label, text) for label, listed in notices.items() for text in listed]
    words = _word_lists([text for _, text in texts])
    sets = [sorted(set(zip(w[:-1], w[1:], strict=True))) for w in words]
    pairs = sorted({p for s in sets for p in s})
    number = {p: k for k, p in enumerate(pairs)}
    hits = staged(find_hits(docs.select("doc_id", "text"), phrases, pairs)
                  .withColumn("row", F.monotonically_increasing_id()), "licence-hits")
    holding = hits.select(F.explode(F.array_distinct(F.transform("hits", lambda h: h["pair"]))).alias("pair"))
    common = {r.pair: r["count"] for r in holding.groupBy("pair").count().collect()}  # a row for each pair of a notice at most
    rank = {p: k for k, p in enumerate(sorted(range(len(pairs)), key=lambda p: (common.get(p, 0), p)))}
    blocks = text_blocks_of(hits, 2 * max((len(w) for w in words), default=1), [rank[k] for k in range(len(pairs))])
    found = containment_join(
        blocks, [(label, [rank[number[p]] for p in s]) for (label, _), s in zip(texts, sets, strict=True) if s], containment)
    per_row = found.groupBy("row").agg(F.collect_set("label").alias("found"), F.max("containment").alias("best"))
    listed = F.array_sort(F.array_union("base_labels", F.coalesce("found", F.array().cast("array<string>"))))
    return hits.join(per_row, "row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(listed, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))
