"""Byte-level BPE as a transducer.

The merges are compiled into a finite-state transducer whose states are made
when first reached. A state is the last emitted token and the bytes not yet
settled; it emits a token as soon as no continuation can change it, which takes
at most as many bytes as the longest token has. Decoding runs token by token
through an incremental UTF-8 state machine.

A sequence of tokens is the BPE encoding of its bytes exactly if every two
neighbours, encoded together, stay apart. So the last token of each prefix
follows from those of shorter prefixes.
"""

from __future__ import annotations

import base64
import codecs
import functools
import gc
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyweave.llm.store import small_batches
from skyweave.llm.tokens import UnitEncoder, id_bytes, tokenizer_file
from skyweave.storage import open_store

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: States after which the transducer starts anew, to bound its memory.
MOST_STATES = 60_000
#: Pairs of neighbouring tokens remembered.
MOST_PAIRS = 1 << 17
#: Distinct words remembered; the transducer's states need memory too.
REMEMBERED = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and numbers."""
    fs, inner = open_store(path)
    with fs.open_input_stream(inner) as f:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, f.read().splitlines()) if a}


class Transducer:
    """Encodes one split-off piece of bytes at a time by merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.bytes = ranks, {r: b for b, r in ranks.items()}
        self.never = 3 * max(self.bytes, default=0) + 3
        self.apart = functools.lru_cache(MOST_PAIRS)(self._apart)
        #: The two tokens whose merge makes a token; those that merging never makes are left out.
        self.parts: dict[int, tuple[int, int] | None] = {}
        for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
            if len(token) == 1:
                self.parts[rank] = None
            elif len(halves := self._merge(token, rank)) == 2:
                self.parts[rank] = (halves[0], halves[1])
        self.begun = {self.bytes[r][:i] for r in self.parts for i in range(1, len(self.bytes[r]))}
        self._restart()

    def _merge(self, token: bytes, below: int) -> list[int]:
        """Tokens left after all merges ranked under ``below``, lowest rank and leftmost first."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], below), i) for i in range(len(parts) - 1))
            if rank >= below:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def _restart(self) -> None:
        self.ids: dict[tuple[int | None, bytes], int] = {}
        self.states: list[tuple] = []
        self.hops: list[dict[int, tuple]] = []
        self._state(None, b"", (), (0,))

    def _state(self, last: int | None, pending: bytes, ends: tuple, live: tuple) -> int:
        """Number of the state in which ``pending`` follows the emitted token ``last``.

        ends: for each prefix of ``pending``, its last token and where that starts.
        live: the places where a later token can still start.
        """
        k = self.ids.setdefault((last, pending), len(self.states))
        if k == len(self.states):
            self.states.append((last, pending, ends, live))
            self.hops.append({})
        return k

    def _apart(self, a: int, b: int) -> bool:
        """Whether two neighbouring tokens stay apart.

        Walks back through the merges that made them, latest first. At each time the
        pieces beside the border would have merged if their rank came before the next
        merge; of equal ranks, the leftmost comes first.
        """
        end = self.never
        while True:
            rank = self.ranks.get(self.bytes[a] + self.bytes[b])
            if rank is not None and 3 * rank + 1 < end:
                return False
            left, right = self.parts[a], self.parts[b]
            if left is None and right is None:
                return True
            if right is None or left is not None and a > b:
                end, a = 3 * a, left[1]
            else:
                end, b = 3 * b + 2, right[0]

    def _extend(self, last: int | None, pending: bytes, ends: tuple, live: tuple, byte: int) -> tuple[bytes, tuple, tuple]:
        """``pending``, ``ends`` and ``live`` of a state after one more byte."""
        pending += bytes((byte,))
        for start in live:
            token = self.ranks.get(pending[start:])
            if token in self.parts:
                before = ends[start - 1][0] if start else last
                if before is None or self.apart(before, token):
                    ends += ((token, start),)
                    break
        return pending, ends, (*[i for i in live if pending[i:] in self.begun], len(pending))

    def _hop(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """The state after one more byte, and the tokens that it settles."""
        last, *old = self.states[state]
        pending, ends, live = self._extend(last, *old, byte)
        emitted = []
        while live[0]:
            firsts = {self._first(ends, i) for i in live}
            if len(firsts) > 1:
                break
            size = firsts.pop()
            last = ends[size - 1][0]
            emitted.append(last)
            pending, live = pending[size:], tuple(i - size for i in live)
            ends = tuple((t, s - size) for t, s in ends[size:])
        return self._state(last, pending, ends, live), tuple(emitted)

    @staticmethod
    def _first(ends: tuple, at: int) -> int:
        """Where the first token ends in the encoding of the first ``at`` pending bytes."""
        while start := ends[at - 1][1]:
            at = start
        return at

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of a piece, as rank-ordered merging gives them."""
        if (whole := self.ranks.get(piece)) is not None:
            return [whole]
        if len(self.states) > MOST_STATES:
            self._restart()
        state, out, rest = 0, [], b""
        for i, byte in enumerate(piece):
            hop = self.hops[state].get(byte)
            if hop is None:  # a way taken for the first time gets no states yet: most never come again
                self.hops[state][byte] = ()
                rest = piece[i:]
                break
            if not hop:
                hop = self.hops[state][byte] = self._hop(state, byte)
            state = hop[0]
            if hop[1]:
                out += hop[1]
        last, pending, ends, live = self.states[state]
        for byte in rest:
            pending, ends, live = self._extend(last, pending, ends, live, byte)
        at, tail = len(pending), []
        while at:
            token, at = ends[at - 1]
            tail.append(token)
        return out + tail[::-1]


class StreamDecoder:
    """Text of a stream of token ids; characters split over tokens wait for their last byte."""

    def __init__(self, tokens: dict[int, bytes]):
        self._tokens = tokens
        #: By the unfinished bytes before a token: the text it completes and the bytes it leaves.
        self._steps: dict[tuple[bytes, int], tuple[str, bytes]] = {}
        self._whole = {}
        for i, b in tokens.items():
            text, rest = self._step(b"", i)
            if not rest:
                self._whole[i] = text

    def _step(self, waiting: bytes, token: int) -> tuple[str, bytes]:
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        text = machine.decode(waiting + self._tokens[token])
        return text, machine.getstate()[0]

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """Pieces of text as they become complete; a character cut off at the end gives U+FFFD."""
        waiting = b""
        for i in ids:
            if not waiting and i in self._whole:
                yield self._whole[i]
                continue
            step = self._steps.get((waiting, i))
            if step is None:
                step = self._steps[waiting, i] = self._step(waiting, i)
            text, waiting = step
            yield text
        if waiting:
            yield "�"

    def text(self, ids: list[int]) -> str:
        try:
            return "".join(map(self._whole.__getitem__, ids))
        except KeyError:
            return "".join(self.decode(ids))


@functools.cache
def _encoder(path: str, pattern: str) -> UnitEncoder:
    transducer, split = Transducer(read_ranks(path)), regex.compile(pattern)

    def encode(units: list[str]) -> list[bytes]:
        gc.disable()  # states and ids hold no cycles: looking for some in them only costs time
        try:
            return [id_bytes([i for p in split.findall(u) for i in transducer.encode(p.encode())]) for u in units]
        finally:
            gc.freeze()
            gc.enable()

    return UnitEncoder(encode, REMEMBERED)


@functools.cache
def _decoder(path: str) -> StreamDecoder:
    return StreamDecoder({i: b for b, i in read_ranks(path).items()})


def encode_texts(df: DataFrame, ranks: str, text: str = "text", pattern: str = PATTERN) -> DataFrame:
    """Add ``ids``: the text's token ids as little-endian unsigned 32-bit integers.

    ranks: path of a rank file that every executor can read. Null and empty texts
    give no ids. Other columns stay; one named ``ids`` is replaced.
    """
    def run(batches):
        encoder = _encoder(ranks, pattern)
        for batch in small_batches(batches):
            yield _with(batch, "ids", pa.array(encoder.encode(batch[text].to_pylist()), pa.binary()))

    return df.drop("ids").mapInArrow(run, df.drop("ids").withColumn("ids", F.lit(b"")).schema)


def decode_ids(df: DataFrame, ranks: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``: the text of the ids in column ``ids`` (null: empty)."""
    def run(batches):
        decoder = _decoder(ranks)
        for batch in small_batches(batches):
            texts = [decoder.text(np.frombuffer(b or b"", "<u4").tolist()) for b in batch[ids].to_pylist()]
            yield _with(batch, "decoded", pa.array(texts, pa.string()))

    return df.drop("decoded").mapInArrow(run, df.drop("decoded").withColumn("decoded", F.lit("")).schema)


def _with(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, name])


def bpe_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of ids and text.

    Null texts count as empty; repeated rows each give a row.
    """
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    ids = encode_texts(docs, ranks).select("doc_id", "ids")
    return decode_ids(ids, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
