"""Token counts of the sections of a text, from one encoding of the whole text.

A section encoded by itself would give other tokens at its edges.  Here the
whole document is encoded once, the place of every token in the text is joined
to the sections by interval, and a token that crosses an edge counts for the
section that holds most of its bytes, the earlier one of equals.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from metricfold.llm.tables import text_blocks, text_buffer
from metricfold.llm.tokens import word_encoder


def token_widths(path: str) -> np.ndarray:
    """Bytes of text behind each id of a byte-level tokenizer.

    Its vocabulary writes every byte as one character.
    """
    encoder = word_encoder(path)
    vocabulary = encoder.tokenizer.get_vocab(with_added_tokens=False)
    widths = np.zeros(encoder.tokenizer.get_vocab_size(), np.int64)
    widths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    return widths


def sections_of_tokens(ends: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The section of each token, and whether it crosses an edge.

    Tokens tile the text and end at ``ends``; section k starts at ``edges[k]``.
    """
    starts = np.concatenate([[0], ends[:-1]])
    first = np.searchsorted(edges, starts, side="right") - 1
    last = np.searchsorted(edges, np.maximum(ends - 1, starts), side="right") - 1
    best, crossing = first.copy(), np.flatnonzero(first < last)
    stops = np.append(edges[1:], ends[-1] if len(ends) else 0)
    held = lambda section, at: np.minimum(stops[section], ends[at]) - np.maximum(edges[section], starts[at])
    for step in range(1, int((last - first).max(initial=0)) + 1):
        at = crossing[first[crossing] + step <= last[crossing]]
        more = held(first[at] + step, at) > held(best[at], at)
        best[at[more]] = first[at[more]] + step
    return best, first < last


def count_tokens(docs: DataFrame, tokenizer_path: str, separator: bytes = b"\n") -> DataFrame:
    """(doc_id, n_tokens, n_crossing, section_tokens) of every row of ``docs`` (doc_id, text).

    A section ends with each ``separator`` (one byte); ``section_tokens`` holds
    their counts in order and adds up to ``n_tokens``.  A null or empty text has one
    section of no tokens.  The tokenizer must be byte-level and keep all bytes.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, widths = word_encoder(tokenizer_path), token_widths(tokenizer_path)
        for batch in text_blocks(batches):
            ids, bounds = encoder.encode(batch.column("text"))
            data, places = text_buffer(batch.column("text"))
            ends = np.cumsum(widths[ids])
            if len(ends) and ends[-1] != len(data):
                raise ValueError(f"{tokenizer_path} doesn't keep every byte of a text")
            breaks = np.flatnonzero(data == separator[0]) + 1
            # An edge at the start of each text; a separator that ends one opens no section.
            texts = np.arange(batch.num_rows)
            inner = breaks[~np.isin(breaks, places)]
            edges = np.concatenate([places[:-1], inner])
            owners = np.concatenate([texts, np.searchsorted(places, inner, side="right") - 1])
            order = np.lexsort((edges, owners))
            edges, owners = edges[order], owners[order]
            section, crossing = sections_of_tokens(ends, edges)
            counts = np.bincount(section, minlength=len(edges))
            firsts = np.searchsorted(owners, np.arange(batch.num_rows + 1))
            crossed = np.concatenate([[0], np.cumsum(crossing)])
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(np.diff(crossed[bounds])),
                 pa.ListArray.from_arrays(firsts.astype(np.int32), pa.array(counts.astype(np.int64)))],
                ["doc_id", "n_tokens", "n_crossing", "section_tokens"])

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_tokens long, n_crossing long, section_tokens array<long>")
