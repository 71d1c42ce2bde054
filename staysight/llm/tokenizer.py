"""Byte-level BPE vocabularies stored as rank files (one base64 token and its rank per line)."""

from __future__ import annotations

import base64
import functools
import json
import os

import numpy as np
import regex
import tiktoken

# Texts are split by this pattern before merging; no token crosses a split.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The encoder's own splitter overflows its stack on white space of several hundred thousand characters.
LONG_TEXT = 100_000


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@functools.cache
def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def added_tokens(rank_file: str) -> dict[str, int]:
    """Tokens outside the ranks, from the tokenizer's JSON file beside the rank file; none without such a file."""
    path = os.path.splitext(rank_file)[0] + ".json"
    if not os.path.exists(path):
        return {}
    with open(path, encoding="utf-8") as description:
        return {token["content"]: token["id"] for token in json.load(description)["added_tokens"]}


@functools.cache
def load_encoding(path: str, with_added: bool = False) -> tiktoken.Encoding:
    """The encoding of a rank file, once per process."""
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(path),
                             special_tokens=added_tokens(path) if with_added else {})


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of the whole text; strings of special tokens are ordinary text."""
    if len(text) <= LONG_TEXT:
        return encoding.encode_ordinary(text)
    return [i for piece in regex.findall(SPLIT_PATTERN, text) for i in encoding._encode_single_piece(piece)]


def encode_with_added(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of the whole text as unsigned 32-bit numbers; strings of the encoding's special tokens become those tokens."""
    if len(text) <= LONG_TEXT:
        return encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)
    special = encoding.special_tokens_set
    parts = regex.split("(" + "|".join(map(regex.escape, special)) + ")", text) if special else [text]
    return np.concatenate([
        np.array([encoding.encode_single_token(part)] if part in special else encode(encoding, part), "<u4") for part in parts])
