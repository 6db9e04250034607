"""Byte-level BPE: texts to token ids and back, with character offsets.

The BPE model of the tokenizers library does the merging.  Its alphabet shows
every byte as a printable character, so ids are looked up byte by byte and no
text is unknown.  Around the model stands a memory of pieces: corpora repeat
their words, and a piece met before costs one dictionary lookup.  Ids are held as
little-endian unsigned 32-bit integers, so a document's ids are the pieces' ids
joined together.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.llm.texts import batches_of, documents_of, read_table
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

# Split pattern of the rank files; each match is encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters with the Unicode property White_Space.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"

REMEMBERED_CHARACTERS = 8_000_000
LONG_TEXT = 1 << 20


def _pieces(letters: str, numbers: str, space: str) -> str:
    """:data:`PATTERN` with its character classes written out."""
    other = f" ?[^{space}{letters}{numbers}]+"
    return f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+|{other}|[{space}]+(?![^{space}])|[{space}]+"


_BEYOND_LATIN_1 = re.compile("[^\0-\xff]")
_LATIN_1_PIECES = re.compile(_pieces("A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe", "\t-\r \x85\xa0"))
_ALL_PIECES = regex.compile(_pieces(r"\p{L}", r"\p{N}", WHITE_SPACE))


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte: itself where it prints, else one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (chr(256 + k) for k in range(256 - len(printable)))
    return {byte: chr(byte) if byte in printable else next(others) for byte in range(256)}


def tokenizer_from_ranks(path: str) -> str:
    """A tokenizer definition (JSON) made from a file of base64 tokens and their ranks.

    A rank file has no merge list.  The merge that makes a token joins the two
    parts left when the token's bytes are merged by lower ranks alone.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    shown = byte_characters()
    as_text = lambda token: "".join(map(shown.__getitem__, token))
    merges = []
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        if len(token) > 1:
            parts = _merged_below(token, ranks, rank)
            if len(parts) == 2:
                merges.append((as_text(parts[0]), as_text(parts[1])))
    vocabulary = {as_text(token): rank for token, rank in ranks.items()}
    made = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    made.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(PATTERN), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    return made.to_str()


def _merged_below(token: bytes, ranks: dict[bytes, int], limit: int) -> list[bytes]:
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, at = min((ranks.get(a + b, limit), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= limit:
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


class _PieceIds(dict):
    """Packed ids of pieces; remembers the ones met so far, up to a number of characters in all."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenize, self._shown, self._characters = tokenizer.model.tokenize, byte_characters(), 0

    def __missing__(self, piece: str) -> bytes:
        self._characters += len(piece)
        if self._characters > REMEMBERED_CHARACTERS:
            self.clear()
            self._characters = len(piece)
        shown = piece.encode().decode("latin-1").translate(self._shown)
        self[piece] = ids = array("I", [token.id for token in self._tokenize(shown)]).tobytes()
        return ids


class Codec:
    """Encodes and decodes with one tokenizer definition that splits texts by :data:`PATTERN`."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        self._ids = _PieceIds(tokenizer)
        bytes_of = {character: byte for byte, character in byte_characters().items()}
        special = {token["content"] for token in json.loads(definition)["added_tokens"]}
        vocabulary = tokenizer.get_vocab()
        self.bytes_by_id = [b""] * (max(vocabulary.values(), default=-1) + 1)
        for token, number in vocabulary.items():
            self.bytes_by_id[number] = token.encode() if token in special else bytes(map(bytes_of.__getitem__, token))

    def encode(self, text: str) -> bytes:
        """Ids of a text.  Strings of special tokens are ordinary text."""
        pattern = _ALL_PIECES if _BEYOND_LATIN_1.search(text) else _LATIN_1_PIECES
        pieces = pattern.findall(text) if len(text) < LONG_TEXT else (match[0] for match in pattern.finditer(text))
        return b"".join(map(self._ids.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        """The text's UTF-8 bytes.  A character may be split over tokens, so only the joined bytes are text."""
        return b"".join(map(self.bytes_by_id.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def offsets(self, text: str, ids: bytes) -> np.ndarray:
        """First and end character (exclusive) of each token.

        Tokens that share a split character all cover that character.
        """
        sizes = np.array([len(self.bytes_by_id[i]) for i in np.frombuffer(ids, "<u4").tolist()], np.int64)
        ends = np.cumsum(sizes)
        raw = np.frombuffer(text.encode(), np.uint8)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1
        if not len(sizes):
            return np.empty((0, 2), np.int64)
        return np.stack([character[ends - sizes], character[ends - 1] + 1], axis=1)


_codecs: dict[str, Codec] = {}


def codec(definition: str) -> Codec:
    """The codec of a definition, one for each Python process."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _codecs:
        _codecs[key] = Codec(definition)
    return _codecs[key]


_ROUND_TRIP = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary()), ("decoded", pa.binary())])


def encode_and_decode(docs: DataFrame, definition: str) -> DataFrame:
    """``(doc_id, n_tokens, ids, decoded)`` of every row: the ids as packed bytes, and the bytes they decode to.

    A null or empty text has no tokens.  Rows with a null or repeated doc_id are encoded like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        made = ((doc_id, own.encode(text.decode())) for doc_id, text in documents_of(batches))
        return batches_of(((doc_id, len(ids) // 4, ids, own.decode(ids)) for doc_id, ids in made), _ROUND_TRIP, 200)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        rows, "doc_id bigint, n_tokens bigint, ids binary, decoded binary"
    )


def byte_level_bpe(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_digests(read_table(spark, folder, "documents"), tokenizer_from_ranks(ranks))


def token_digests(docs: DataFrame, definition: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` of every row."""
    coded = encode_and_decode(docs, definition)
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
