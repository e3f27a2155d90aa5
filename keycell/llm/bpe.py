"""Byte-level BPE encoding and decoding by forced-boundary splitting.

Two neighbouring bytes that never stand side by side inside any vocabulary token can never end
up in one token, so every such pair in a text is a certain token boundary. Texts are cut there,
each fragment is encoded on its own, and the ids are concatenated. Fragments repeat a lot, so
their ids are kept in a bounded table per Python worker.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from keycell.llm.shared import packed, unpacked
from keycell.llm.words import blocks

# The public split pattern of byte-level BPE, for Latin texts: no merge crosses its pieces.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# White space with the word after it. The split pattern always begins a piece where white space
# begins, so texts can be cut there first, and the ids of whole runs can be looked up.
# The characters are those of Unicode's White_Space.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
RUNS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
KEPT_FRAGMENTS = 200_000


def byte_characters() -> list[str]:
    """The character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves, other bytes for U+0100 onwards, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class ForcedBoundaryBpe:
    """Encoder and decoder for a byte-level BPE file of the ``tokenizers`` library."""

    def __init__(self, spec: bytes):
        settings = json.loads(spec)
        before = settings["pre_tokenizer"] or {}
        if settings["normalizer"] or before.get("type") != "ByteLevel" or before.get("add_prefix_space"):
            raise ValueError("only byte-level BPE without normalizer or prefix space is supported")
        self._model = Tokenizer.from_str(spec.decode()).model
        self._splitter = ByteLevel(add_prefix_space=False)
        self._characters = byte_characters()
        self._byte_values = {ord(c): b for b, c in enumerate(self._characters)}
        byte_of = {c: b for b, c in enumerate(self._characters)}
        vocabulary = settings["model"]["vocab"]
        added = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self._token_bytes = [b""] * (1 + max([*vocabulary.values(), *added.values()]))
        self._together: set[bytes] = set()  # byte pairs inside tokens
        for token, i in vocabulary.items():
            if token not in added:
                raw = bytes(byte_of[c] for c in token)
                self._token_bytes[i] = raw
                self._together.update(raw[j : j + 2] for j in range(len(raw) - 1))
        for token, i in added.items():
            self._token_bytes[i] = token.encode()
        self._added = added
        self._added_pattern = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        self._by_run = not any(RUNS.findall(token) != [token] for token in added)
        self._fragments: dict[bytes, bytes] = {}
        self._runs: dict[str, bytes] = {}

    def fragments(self, piece: bytes) -> list[bytes]:
        """Cut between all neighbouring bytes that no vocabulary token holds side by side."""
        together = self._together
        out, start = [], 0
        for i in range(1, len(piece)):
            if piece[i - 1 : i + 1] not in together:
                out.append(piece[start:i])
                start = i
        out.append(piece[start:])
        return out

    def _pieces(self, text: str) -> list[bytes]:
        """A text as the library splits it. Beyond the Latin blocks, which no new letters can enter, this is
        left to the library itself, whose Unicode version decides what is a letter."""
        if text.isascii() or max(text) < "\u0250":
            return [piece.encode() for piece in PIECES.findall(text)]
        return [piece.translate(self._byte_values).encode("latin-1") for piece, _ in self._splitter.pre_tokenize_str(text)]

    def _encode_fragment(self, fragment: bytes) -> bytes:
        found = self._fragments.get(fragment)
        if found is None:
            text = "".join([self._characters[b] for b in fragment])
            found = np.array([t.id for t in self._model.tokenize(text)], np.int32).tobytes()
            self._fragments[fragment] = found
        return found

    def _encode_run(self, run: str) -> bytes:
        out = []
        for part in self._added_pattern.split(run) if self._added_pattern else [run]:
            if part in self._added:
                out.append(np.int32(self._added[part]).tobytes())
            else:
                for piece in self._pieces(part):
                    out += map(self._encode_fragment, self.fragments(piece))
        found = b"".join(out)
        if len(run) < 64:
            self._runs[run] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text. Strings of added tokens count as those tokens."""
        if len(self._runs) > KEPT_FRAGMENTS:
            self._runs.clear()
        if len(self._fragments) > KEPT_FRAGMENTS:
            self._fragments.clear()
        known = self._runs.get
        runs = RUNS.findall(text) if self._by_run else [text]
        return np.frombuffer(b"".join([known(r) or self._encode_run(r) for r in runs]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids; bytes that are no valid UTF-8 become U+FFFD."""
        raw = b"".join(map(self._token_bytes.__getitem__, ids.tolist()))
        return raw.decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _codec(spec: bytes) -> ForcedBoundaryBpe:
    """One codec per Python worker, so that later tasks find the ids of earlier fragments."""
    return ForcedBoundaryBpe(spec)


def bpe_round_trip(docs: DataFrame, tokenizer: str | None = None, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``token_ids`` (array of int) and ``decoded``, the text of those ids.

    ``tokenizer`` is the path of a tokenizer file; default: ``byte_bpe_50k.json`` in the folder
    that the environment variable TOKENIZER_DIR names. It is read once, on the driver. A NULL or
    empty text gives an empty array and an empty string. Other columns stay, repeated rows too;
    columns already named ``token_ids`` or ``decoded`` are replaced. There is no shuffle.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    row, others = packed(docs, text, "token_ids", "decoded")
    source = docs.select(row, docs[text].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _codec(spec.value)
        for batch, texts in blocks(batches, "text"):
            ids = [bpe.encode((t or b"").decode("utf-8", "replace")) for t in texts]
            ends = np.cumsum([0, *map(len, ids)])
            token_ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
            decoded = pa.array([bpe.decode(i) for i in ids], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), token_ids, decoded], names=["row", "token_ids", "decoded"]
            )

    added = StructType.fromDDL("token_ids array<int>, decoded string")
    schema = StructType([source.schema["row"], *added])
    return source.mapInArrow(run, schema).select(*unpacked(others), "token_ids", "decoded")
