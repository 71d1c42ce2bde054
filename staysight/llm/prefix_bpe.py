"""Byte-level BPE encoding and decoding with a table of prefixes.

For every prefix of a byte string exactly one token can end its encoding. The table stores that token for
each prefix; reading it backwards gives the ids. Because an entry depends only on the bytes before it,
bytes can be appended without touching earlier entries, and after an edit only the entries near it change.
"""

from __future__ import annotations

import functools
import itertools
from array import array
from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.llm.tokenizer import SPLIT_PATTERN, default_rank_file, load_ranks
from staysight.llm.workspace import texts_of

SPLITTER = regex.compile(SPLIT_PATTERN)
# Encoded pieces that each half of a task's memory holds, and documents whose new pieces are encoded together.
REMEMBERED = 200_000
TOGETHER = 256


class MergeRules:
    """Which tokens may stand next to each other, derived from the ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [token for token, _ in sorted(ranks.items(), key=lambda x: x[1])]
        self.longest = max(map(len, ranks))
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for token in self.tokens:
            for cut in range(1, len(token)):
                pair = ranks.get(token[:cut]), ranks.get(token[cut:])
                # A token comes from the two parts that stay apart under all earlier merges.
                if None not in pair and max(pair) < ranks[token] and self.stay_apart(*pair):
                    self.halves[ranks[token]], self.merged[pair] = pair, ranks[token]
                    break

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether encoding the bytes of two tokens together gives these two tokens.

        Merges happen in order of rank, and from left to right within a rank. Going back in time, the younger
        of the two tokens at the border is undone; a merge across the border spoils the pair if it would have
        come before the merges that formed the two sides.
        """
        left_ends = right_ends = len(self.tokens)
        while True:
            across = self.merged.get((left, right))
            if across is not None and across < left_ends and across <= right_ends:
                return False
            if left > right:
                if left not in self.halves:
                    return True
                left_ends, left = left, self.halves[left][1]
            else:
                if right not in self.halves:
                    return True
                right_ends, right = right, self.halves[right][0]


class PrefixTable:
    """A byte string and, for each of its prefixes, the last token of the prefix's encoding."""

    def __init__(self, rules: MergeRules, data: bytes = b""):
        self.rules, self.data, self.last = rules, b"", []
        self.append(data)

    def _last_token(self, end: int) -> int:
        ranks, data, last = self.rules.ranks, self.data, self.last
        for start in range(end - 1, max(-1, end - self.rules.longest - 1), -1):
            token = ranks.get(data[start:end])
            if token is not None and (start == 0 or self.rules.stay_apart(last[start - 1], token)):
                return token
        raise ValueError(f"no token of the vocabulary can end the first {end} bytes")

    def append(self, data: bytes) -> None:
        start, self.data = len(self.data), self.data + data
        for end in range(start + 1, len(self.data) + 1):
            self.last.append(self._last_token(end))

    def replace(self, start: int, end: int, data: bytes) -> None:
        """Put ``data`` in place of the bytes from ``start`` to ``end``; entries far behind the edit are kept."""
        old, tail = self.last[end:], self.data[end:]
        self.data, self.last = self.data[:start], self.last[:start]
        self.append(data)
        self.data += tail
        settled = 0
        for place, before in enumerate(old):
            # Entries depend on the last `longest` ones: once so many agree, the rest is as before.
            if settled == self.rules.longest:
                self.last += old[place:]
                return
            self.last.append(self._last_token(len(self.last) + 1))
            settled = settled + 1 if self.last[-1] == before else 0

    def ids(self) -> list[int]:
        found, end = [], len(self.last)
        while end:
            found.append(self.last[end - 1])
            end -= len(self.rules.tokens[found[-1]])
        return found[::-1]


class PieceEncoder:
    """Encodes texts piece by piece and remembers the pieces' ids (little-endian unsigned 32-bit numbers)."""

    def __init__(self, rules: MergeRules):
        self.rules, self.known, self.older = rules, {}, {}

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode new pieces in sorted order: each starts from the prefix it shares with the one before."""
        table = PrefixTable(self.rules)
        for data, piece in sorted((piece.encode(), piece) for piece in pieces):
            shared, most = 0, min(len(data), len(table.data))
            while shared < most and data[shared] == table.data[shared]:
                shared += 1
            del table.last[shared:]
            table.data = data[:shared]
            table.append(data[shared:])
            self.known[piece] = array("I", table.ids()).tobytes()

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        for some in itertools.batched(texts, TOGETHER):
            split = [SPLITTER.findall(text) for text in some]
            if len(self.known) > REMEMBERED:  # pieces that come up again move to the new half
                self.known, self.older = {}, self.known
            new = set(itertools.chain.from_iterable(split)).difference(self.known)
            again = new & self.older.keys()
            self.known.update((piece, self.older[piece]) for piece in again)
            self.learn(new - again)
            for pieces in split:
                yield b"".join(map(self.known.__getitem__, pieces))


@functools.cache
def load_encoder(rank_file: str) -> PieceEncoder:
    return PieceEncoder(MergeRules(load_ranks(rank_file)))


def encode_batches(batches: Iterator[pa.RecordBatch], rank_file: str) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to (doc_id, ids)."""
    encoder = load_encoder(rank_file)
    for batch in batches:
        ids = pa.array(encoder.encode(texts_of(batch.column(1))), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=["doc_id", "ids"])


def decode_ids(ids: bytes, tokens: list[bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, array("I", ids)))


def digest_batches(batches: Iterator[pa.RecordBatch], rank_file: str) -> Iterator[pa.RecordBatch]:
    """(doc_id, ids) to the number of ids, and SHA-256 of the ids as decimal numbers joined by spaces and of the decoded bytes."""
    tokens = load_encoder(rank_file).rules.tokens
    names = list(map(str, range(len(tokens))))
    for batch in batches:
        rows = []
        for value in batch.column(1):
            ids = value.as_py()
            listed = " ".join(map(names.__getitem__, array("I", ids))).encode()
            rows.append((len(ids) // 4, sha256(listed).hexdigest(), sha256(decode_ids(ids, tokens)).hexdigest()))
        columns = [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 3, (pa.int64(), pa.string(), pa.string()))]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns],
                                         names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def encode_texts(docs: DataFrame, rank_file: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 digest: bool = False) -> DataFrame:
    """(doc_id, ids) of every whole text, ids as little-endian unsigned 32-bit numbers.

    With ``digest``, digests of the ids and of the text decoded from them come in place of the ids. A null text
    is empty and has no ids. Repeated rows and rows without an id are encoded like others, no rows give none,
    and other columns are ignored.
    """
    path = rank_file or default_rank_file()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    if digest:
        return rows.mapInArrow(lambda batches: digest_batches(encode_batches(batches, path), path),
                               f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    return rows.mapInArrow(lambda batches: encode_batches(batches, path), f"doc_id {kind}, ids binary")


def decode_texts(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """(doc_id, decoded) for encoded texts, ``decoded`` as bytes."""
    path = rank_file or default_rank_file()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = load_encoder(path).rules.tokens
        for batch in batches:
            decoded = pa.array((decode_ids(value.as_py(), tokens) for value in batch.column(1)), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), decoded], names=["doc_id", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, decoded binary")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode the whole documents table and return digests of both."""
    return encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), digest=True)
