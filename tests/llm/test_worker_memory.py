"""What a worker holds while it encodes or scores texts, on words made up for the tests."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from metricfold.llm import toxicity
from metricfold.llm.jobs import tokenizer_file
from metricfold.llm.tokens import WordEncoder


class Recorder:
    """A tokenizer that notes the texts of each call."""

    def __init__(self, tokenizer):
        self.__dict__.update(tokenizer=tokenizer, calls=[])

    def __getattr__(self, name):
        found = getattr(self.tokenizer, name)
        if not name.startswith("encode_batch"):
            return found
        return lambda texts, **options: (self.calls.append("".join(texts)), found(texts, **options))[1]

    def __setattr__(self, name, value):
        setattr(self.tokenizer, name, value)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_new_words_are_encoded_some_thousand_at_a_time_without_separators(name):
    letters = np.random.default_rng(8).integers(97, 123, (20_000, 8), np.uint8)
    text = "Some" + "".join(f" {bytes(w).decode()}" for w in letters) + " it's 12 o'clock,  naïve\n<|endoftext|> end"
    encoder = WordEncoder(tokenizer_file(name))
    encoder.tokenizer = recorder = Recorder(encoder.tokenizer)
    ids, _ = encoder.encode(pa.array([text]))
    assert max(map(len, recorder.calls)) < len(text) / 3
    assert sum(call.count(encoder.separator) for call in recorder.calls) < 100
    assert ids.tolist() == recorder.encode(text, add_special_tokens=False).ids


def test_scoring_holds_the_responses_of_one_width_at_a_time():
    filters = [np.ones((w, 12, 6), np.float32) for w in toxicity.WIDTHS]
    network = toxicity.TextNetwork(np.ones((10, 12), np.float32), filters, np.zeros(19, np.float32), np.ones(18, np.float32), np.zeros(4))
    words = 200_000
    tracemalloc.start()
    try:
        network.logits(np.zeros(words, np.int64), np.ones((1, 2), np.int32), np.array([0, words]))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 1.5 * words * filters[0].itemsize * 18  # the responses of all widths, and half as much again
