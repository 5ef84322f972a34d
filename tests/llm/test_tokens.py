from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken

from skyweave.llm.byte_bpe import StreamDecoder, Transducer
from skyweave.llm.token_files import PerfectHash


def test_transducer_with_ties_and_tokens_that_merging_never_makes():
    rng = random.Random(2)
    ranks = {bytes([c]): i for i, c in enumerate(b"abc")}
    for token in (b"ab", b"aa", b"bc", b"aab", b"aaaa", b"abc", b"cabca"):  # nothing merges to the last one
        ranks[token] = len(ranks)
    plain = tiktoken.Encoding("tiny", pat_str=r"\w+", mergeable_ranks=ranks, special_tokens={})
    own = Transducer(ranks)
    for _ in range(3000):
        text = "".join(rng.choice("aabc") for _ in range(rng.randint(1, 14)))
        assert own.encode(text.encode()) == plain.encode_ordinary(text)


def test_decoder_waits_for_split_characters():
    decoder = StreamDecoder({0: "é".encode()[:1], 1: "é".encode()[1:] + b"x", 2: b"y"})
    assert list(decoder.decode([2, 0, 1])) == ["y", "", "éx"] and "".join(decoder.decode([0])) == "�"


def test_perfect_hash_fills_every_slot():
    for n in (0, 1, 1000, 50_000):
        keys = np.random.default_rng(n).choice(10**9, n, replace=False) - 5 * 10**8
        assert sorted(PerfectHash.build(keys).slots(keys).tolist()) == list(range(n))
