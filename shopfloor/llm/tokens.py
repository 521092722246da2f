"""Byte-level BPE encoding and decoding of whole texts, cut at certain boundaries.

A pair of bytes that occurs inside no vocabulary token can never end up in
one token, so a text may be cut between them and its pieces encoded on their
own. In byte-level vocabularies nearly every byte before white space gives such
a pair, and the pre-tokeniser starts a new piece there as well. The pieces, mostly
words, repeat a lot, so a task encodes most distinct ones only once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache
from struct import pack

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

MAX_PIECES = 150_000
CHARS_AT_ONCE = 500_000
WHITE_SPACE = b" \n\t\r"


def byte_alphabet() -> dict[str, int]:
    """Characters by which byte-level vocabularies write the 256 byte values.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each token by its id; added tokens are plain text."""
    alphabet = byte_alphabet()
    out = [b""] * (max(tokenizer.get_vocab(with_added_tokens=True).values(), default=-1) + 1)
    for token, i in tokenizer.get_vocab(with_added_tokens=False).items():
        out[i] = bytes(alphabet[c] for c in token)
    for i, token in tokenizer.get_added_tokens_decoder().items():
        out[i] = token.content.encode()
    return out


def joined_to_white_space(vocabulary: list[bytes]) -> set[int]:
    """Bytes that some token continues with white space; after any other byte, white space begins a new token."""
    pairs = {pair for token in vocabulary for pair in zip(token, token[1:], strict=False)}
    return {a for a, b in pairs if b in WHITE_SPACE and a not in WHITE_SPACE}


def piece_pattern(joined: set[int]) -> re.Pattern:
    """Matches the pieces of a text one after the other: white space and what follows it, up to the next certain cut."""
    white = WHITE_SPACE.decode()
    piece = f"[{white}]*[^{white}]+"
    # Characters whose last byte may share a token with white space; of those beyond 16 bits, all.
    ends = "".join(chr(c) for c in range(0x10000) if (c if c < 128 else 128 | c & 63) in joined and not 0xD800 <= c < 0xE000)
    after = f"(?<=[{re.escape(ends)}])" if ends else ""
    if max(joined, default=0) > 127:
        after = f"(?:{after}|(?<=[\U00010000-\U0010ffff]))"
    if after:
        piece += f"(?:{after}[{white}]+[^{white}]*)*"
    return re.compile(f"{piece}|[{white}]+")


class PieceCodec:
    """Encodes and decodes texts with one tokeniser file, remembering pieces."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.vocabulary = token_bytes(self.tokenizer)
        self.pieces = piece_pattern(joined_to_white_space(self.vocabulary)).findall
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, as the tokeniser gives them for the whole text."""
        pieces = [self.pieces(t) for t in texts]
        if len(self.known) > MAX_PIECES:
            # Pieces that come again before the next change stay.
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        new = {p for ps in pieces for p in ps if p not in known}
        known.update((p, older[p]) for p in new if p in older)
        if new := [p for p in new if p not in older]:
            encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
            known.update(zip(new, (pack(f"<{len(ids)}I", *ids) for ids in (e.ids for e in encoded)), strict=True))
        return [np.frombuffer(b"".join(map(known.__getitem__, ps)), "<u4") for ps in pieces]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of token ids, special tokens included."""
        return b"".join(map(self.vocabulary.__getitem__, ids.tolist())).decode("utf-8", "replace")


@cache
def codec(path: str) -> PieceCodec:
    """The codec of a tokeniser file, loaded once per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores
    return PieceCodec(path)


def in_parts(texts: pd.Series) -> Iterator[list[str]]:
    """The texts in order, NULL as empty, in lists of a bounded number of characters."""
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size > CHARS_AT_ONCE:
            yield part
            part, size = [], 0
    yield part


def encode_texts(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` (array<int>): the whole text's ids, no special tokens added.

    A NULL or empty text has no ids. Other columns stay; an earlier
    ``token_ids`` column is replaced. The file must be a byte-level BPE
    tokeniser that every executor can read at the same path.
    """

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([ids.view("<i4") for part in in_parts(texts) for ids in codec(tokenizer_file).encode(part)])

    return docs.withColumn("token_ids", encode(text_col))


def decode_ids(encoded: DataFrame, tokenizer_file: str, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the text of an array of ids, special tokens included; NULL gives empty."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in batches:
            yield pd.Series([codec(tokenizer_file).decode(np.asarray([] if x is None else x, int)) for x in column])

    return encoded.withColumn("decoded", decode(ids_col))


def token_digests(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text; keep counts and digests instead of ids and text.

    Returns the id column, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the
    decoded text in UTF-8), one row per input row.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = codec(tokenizer_file)
        for texts in batches:
            rows = []
            for part in in_parts(texts):
                for ids in own.encode(part):
                    decoded = own.decode(ids).encode()
                    rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(id_col), digests(text_col).alias("d")).select(id_col, "d.*")
