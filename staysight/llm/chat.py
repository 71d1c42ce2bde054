"""Chat formatting on token level.

Each turn becomes ``<|turn|>role<|body|>text<|end|>``. Role and text are encoded on their own and the three
markers are spliced in as reserved ids, so no text can produce a marker. Control strings inside a text (of
this template and of other common ones) also get a backslash after their first character, which reading
removes again; the output therefore stays unambiguous when written as plain text. The loss mask is the
running sum of +1 where a trained text starts and -1 where it ends.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staysight.llm.tokenizer import default_rank_file, encode, load_encoding, load_ranks

MARKERS = ("<|turn|>", "<|body|>", "<|end|>")
FOREIGN_CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>", "<|im_start|>", "<|im_end|>")
# A control string with any number of backslashes after its first character.
CONTROL = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in MARKERS + FOREIGN_CONTROLS))


def escape(text: str) -> str:
    return CONTROL.sub(lambda found: f"{found[0][0]}\\{found[0][1:]}", text)


def unescape(text: str) -> str:
    return CONTROL.sub(lambda found: found[0][0] + found[0][2:], text)


def assemble(segments: Sequence[tuple[list[int], bool]]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the (ids, trained) segments in a row, and their loss mask."""
    ends = np.cumsum([len(ids) for ids, _ in segments])
    steps = np.zeros(int(ends[-1]) + 1, np.int8)
    for (ids, trained), end in zip(segments, ends):
        if trained and ids:
            steps[end - len(ids)] += 1
            steps[end] -= 1
    return np.concatenate([np.array(ids, np.int32) for ids, _ in segments]), np.cumsum(steps[:-1], dtype=np.int8)


def format_conversations(turns: DataFrame, trained_roles: Sequence[str] = ("assistant",),
                         rank_file: str | None = None) -> DataFrame:
    """Encode the rows (conv_id, turn, role, text); one row per turn: conv_id, start, ids, loss_mask.

    ``start`` is the turn's position in its conversation's token stream, so a conversation of any length is
    the concatenation of its rows by ``start``. Turns are ordered by turn, role and text; nulls come first.
    Null roles and texts are empty, repeated rows are turns of their own, a null conv_id is a conversation
    too, and other columns are ignored.
    """
    path = rank_file or default_rank_file()

    def encode_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(path)
        turn, body, end = (([encoding.n_vocab + i], False) for i in range(len(MARKERS)))
        for batch in batches:
            made = []
            for role, text in zip(batch.column(2), batch.column(3)):
                role, text = role.as_py() or "", text.as_py() or ""
                made.append(assemble([turn, (encode(encoding, escape(role)), False), body,
                                      (encode(encoding, escape(text)), role in trained_roles), end]))
            columns = [pa.array([m[0] for m in made], pa.list_(pa.int32())), pa.array([m[1] for m in made], pa.list_(pa.int8()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns],
                                             names=["conv_id", "turn", "role", "text", "ids", "loss_mask"])

    rows = turns.select("conv_id", "turn", "role", "text")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    encoded = rows.mapInArrow(encode_turns, f"{kinds}, ids array<int>, loss_mask array<tinyint>")
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.size("ids")).over(before), F.lit(0))
    return encoded.select("conv_id", start.alias("start"), "ids", "loss_mask")


def read_turns(formatted: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Decode formatted turns: conv_id, start, role, text, loss_text (all under the mask), formatted (as plain text)."""
    path = rank_file or default_rank_file()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in load_ranks(path).items()}
        body = len(tokens) + 1
        tokens |= {len(tokens) + i: marker.encode() for i, marker in enumerate(MARKERS)}

        def decoded(ids: np.ndarray) -> str:
            return b"".join(map(tokens.__getitem__, ids.tolist())).decode()

        for batch in batches:
            rows = []
            for ids, mask in zip(batch.column(2), batch.column(3)):
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy()
                cut = int(np.flatnonzero(ids == body)[0])
                rows.append((unescape(decoded(ids[1:cut])), unescape(decoded(ids[cut + 1:-1])),
                             unescape(decoded(ids[mask > 0])), decoded(ids)))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *(pa.array(c, pa.string()) for c in columns)],
                                             names=["conv_id", "start", "role", "text", "loss_text", "formatted"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "start", "ids", "loss_mask").mapInArrow(
        read, f"conv_id {kind}, start bigint, role string, text string, loss_text string, formatted string")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row per conversation: number of turns, SHA-256 of all turns and of all text under the loss mask, lengths.

    The turns of a conversation are hashed one after another as they stream by, so its length doesn't matter.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, open_row = None, None

        def closed(rows: list[list]) -> pa.RecordBatch:
            made = [[r[0], r[1], r[2].hexdigest(), r[3], r[4].hexdigest(), r[5]] for r in rows]
            kinds = (conv_kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(list(zip(*made)) or [()] * 6, kinds)],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

        for batch in batches:
            conv_kind, done = batch.column(0).type, []
            for conv_id, turn, loss_text, chars in zip(*(column for column in batch.columns)):
                if open_row is None or conv_id.as_py() != conversation:
                    done += [open_row] if open_row else []
                    conversation = conv_id.as_py()
                    open_row = [conversation, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                loss = loss_text.as_py()
                open_row[1] += 1
                open_row[2].update(turn.as_py().encode())
                open_row[3] += len(loss)
                open_row[4].update(loss.encode())
                open_row[5] += chars.as_py()
            yield closed(done)
        if open_row:
            yield closed([open_row])

    newline: Column = F.lit("\n")
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "start").select(
        "conv_id", F.concat("role", newline, "text", newline), "loss_text", F.length("formatted").cast("long"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(digest, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                      "loss_sha256 string, formatted_chars bigint")
