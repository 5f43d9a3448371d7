"""BPE encoding with reuse of content-defined chunks, and decoding."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomrec.llm.hashing import byte_values, window_hashes
from loomrec.llm.tokens import WHITE, byte_alphabet
from loomrec.llm.words import chunks, record_batch

#: Bytes whose rolling hash decides on a cut, and the mean number of bytes between cuts.
WINDOW = 32
MEAN_CHUNK = 1024
#: Bytes of chunk text a task remembers.
CACHE_BYTES = 16 << 20
#: Where a byte-level BPE splits texts before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The first and the last place where white space follows another character.
_FIRST_SPLIT = re.compile(rf"[^{WHITE}](?=[{WHITE}])")
_LAST_SPLIT = re.compile(rf".*[^{WHITE}](?=[{WHITE}])", re.DOTALL)
_LONG_RUN = re.compile(rf"[^{WHITE}]{{5000}}|[{WHITE}]{{5000}}")


def cut_texts(texts: list[bytes]) -> list[list[str]]:
    """Each text as chunks that end where the hash of the last ``WINDOW`` bytes is a multiple of ``MEAN_CHUNK``.

    Shared passages are cut at the same places, wherever they stand. No character is cut.
    """
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    cuts = np.flatnonzero(window_hashes(byte_values()[data], WINDOW) % np.uint64(MEAN_CHUNK) == 0) + WINDOW
    cuts = cuts[cuts < len(data)]
    cuts = cuts[data[cuts] & 0xC0 != 0x80]
    out, start = [], 0
    for text in texts:
        end = start + len(text)
        at = [start, *cuts[np.searchsorted(cuts, start + WINDOW) : np.searchsorted(cuts, end)].tolist(), end]
        out.append([text[a - start : b - start].decode() for a, b in zip(at, at[1:]) if b > a])
        start = end
    return out


class ChunkEncoder:
    """Encodes texts chunk by chunk with a byte-level BPE; a chunk seen before is not encoded again.

    A cut may part what belongs together, so every join is repaired: text on both sides of it is
    joined and encoded anew, up to the nearest place on either side where white space follows
    another character. The tokenizer always splits there, so from there on the ids of both chunks
    are exactly those of the whole text. Where a chunk has no such place, the repair reaches on
    into the next one.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        split = parts["pre_tokenizer"] or {}
        if parts["normalizer"] or parts["model"]["type"] != "BPE" or split.get("type") != "ByteLevel" or split["add_prefix_space"]:
            raise ValueError(f"{path} does not hold a plain byte-level BPE")
        self.special = [t["content"] for t in parts["added_tokens"]]
        byte_of = {chr(c): b for b, c in byte_alphabet().items()}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in parts["model"]["vocab"].items() if t not in self.special}
        self.model = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.known: dict[str, tuple[int, int, list[int]]] = {}
        self.size = 0

    def _chunk(self, text: str) -> tuple[int, int, list[int]]:
        """The first and last certain split of a chunk, and the ids between them."""
        found = self.known.get(text)
        if found is None:
            first = _FIRST_SPLIT.search(text)
            if first:
                start, end = first.start() + 1, _LAST_SPLIT.match(text).end()
                found = start, end, self.model.encode_ordinary(text[start:end])
            else:
                found = len(text), len(text), []
            self.size += len(text)
            if self.size > CACHE_BYTES:
                self.known, self.size = {}, len(text)
            self.known[text] = found
        return found

    def encode(self, text_chunks: list[str]) -> list[int]:
        """Ids of the text that the chunks make up."""
        ids: list[int] = []
        joint: list[str] = []
        for text in text_chunks:
            start, end, inner = self._chunk(text)
            joint.append(text[:start])
            if start < len(text):
                ids += self.model.encode_ordinary("".join(joint))
                ids += inner
                joint = [text[end:]]
        return ids + self.model.encode_ordinary("".join(joint))

    def code(self, text: str, text_chunks: list[str]) -> tuple[np.ndarray, str]:
        """Ids of ``text``, which ``text_chunks`` make up, and the text decoded from them.

        The tokenizers library itself handles texts that name a special token and those with an
        overlong run of one kind of character.
        """
        if any(s in text for s in self.special) or _LONG_RUN.search(text):
            ids = self.library.encode(text, add_special_tokens=False).ids
            return np.array(ids, dtype="<u4"), self.library.decode(ids, skip_special_tokens=False)
        ids = self.encode(text_chunks)
        return np.array(ids, dtype="<u4"), self.model.decode_bytes(ids).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def chunk_encoder(path: str) -> ChunkEncoder:
    """The process's own encoder of a tokenizer file."""
    return ChunkEncoder(path)


_CODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("decoded", pa.string())])
_DIGESTS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])


def _coded(batch: pa.RecordBatch, reuse: ChunkEncoder) -> Iterator[tuple[int, np.ndarray, str]]:
    """The id, token ids and decoded text of each row."""
    texts = batch.column("text").to_pylist()
    for doc_id, text, parts in zip(batch.column("doc_id").to_pylist(), texts, cut_texts([t.encode() for t in texts])):
        yield doc_id, *reuse.code(text, parts)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every text and the text decoded from them: ``doc_id, ids, decoded``.

    Ids equal those of the tokenizers library with ``add_special_tokens=False`` and without
    truncation or padding; decoding keeps special tokens. Null counts as empty and has no ids;
    repeated rows are encoded each; an empty table gives no rows; other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reuse = chunk_encoder(tokenizer)
        for batch in chunks(batches):
            yield record_batch(list(_coded(batch, reuse)), _CODED)

    return _texts(docs).mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def code_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """As ``encode_documents``, but checksums in place of ids and text, taken where they are made.

    Returns ``doc_id, n_tokens, ids_sha256`` (of little-endian unsigned 32-bit ids) and
    ``decoded_sha256`` (of UTF-8).
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reuse = chunk_encoder(tokenizer)
        for batch in chunks(batches):
            digests = [
                (i, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
                for i, ids, text in _coded(batch, reuse)
            ]
            yield record_batch(digests, _DIGESTS)

    return _texts(docs).mapInArrow(encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
