import hashlib
import itertools
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from loomrec.llm import bpe, packing, token_files
from loomrec.llm.packing import pack, pack_documents
from loomrec.llm.token_files import EliasFano, read_document_ids, read_token_index, write_token_files
from loomrec.llm.tokens import Encoder, tokenizer_file
from tests.llm.corpus import by_id, table, texts

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")


def library_ids(name: str, rows: list[str | None]) -> list[list[int]]:
    library = Tokenizer.from_file(tokenizer_file(name))
    return [library.encode(t or "", add_special_tokens=False).ids for t in rows]


def odd_texts() -> list[str]:
    rng = random.Random(3)
    parts = ["a", "b", " ", "  ", "\n", "\t", "é", "é", "'s", "'", "23", "<|endoftext|>", "Σ", "\xa0", "\x1c", "\x85", "的", "🙂", "!", "it's", "İ", "ALİ", "ı", ", "]
    return ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)] + [" " * 3000, "a" * 3000]


@pytest.mark.parametrize("name", FILES)
def test_encoder_equals_the_library(name):
    rows = odd_texts()
    ids, lengths = Encoder(tokenizer_file(name)).encode(rows)
    assert np.split(ids, np.cumsum(lengths)[:-1])[0].tolist() == library_ids(name, rows[:1])[0]
    assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == library_ids(name, rows)


@pytest.mark.parametrize("mean, window", [(3, 1), (8, 3)])
def test_joins_of_chunks_are_repaired(monkeypatch, mean, window):
    monkeypatch.setattr(bpe, "MEAN_CHUNK", mean)
    monkeypatch.setattr(bpe, "WINDOW", window)
    short = [t for t in odd_texts() if "<|" not in t]
    rows = ["".join(short[i : i + 4]) for i in range(0, len(short), 4)]
    reuse = bpe.ChunkEncoder(tokenizer_file(FILES[0]))
    cut = bpe.cut_texts([t.encode() for t in rows])
    assert sum(map(len, cut)) > 2 * len(rows)
    assert [reuse.encode(c) for c in cut] == library_ids(FILES[0], rows)


def test_encode_and_decode(spark):
    rows = texts() + ["a <|endoftext|> b"]
    path = tokenizer_file(FILES[0])
    found, digests = by_id(bpe.encode_documents(table(spark, rows), path)), by_id(bpe.code_digests(table(spark, rows), path))
    for i, ids in enumerate(library_ids(FILES[0], rows)):
        row, digest, text = found[3 * i + 5], digests[3 * i + 5], (rows[i] or "").encode()
        assert row["ids"] == ids and row["decoded"].encode() == text
        assert digest["ids_sha256"] == hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest()
        assert digest["decoded_sha256"] == hashlib.sha256(text).hexdigest() and digest["n_tokens"] == len(ids)


def test_elias_fano_returns_every_number():
    rng = np.random.default_rng(1)
    for size, top in ((0, 1), (1, 1), (1, 10**12), (3000, 10), (3000, 10**9)):
        values = np.sort(rng.integers(0, top, size))
        coded = EliasFano.of(values)
        assert values.tolist() == [coded[i] for i in range(size)]
    assert len(coded.low) + len(coded.high) + len(coded.samples) < 3000 * 3.2


def test_token_files_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_TEXT", 2000)
    rows = texts()
    write_token_files(table(spark, rows), str(tmp_path / "ids"), tokenizer_file(FILES[0]))
    found, start = by_id(read_token_index(spark, str(tmp_path / "ids"))), 0
    for i, ids in enumerate(library_ids(FILES[0], rows)):
        crc = zlib.crc32(np.array([*ids, 0], dtype="<u4").tobytes())
        assert found[3 * i + 5] == {"doc_id": 3 * i + 5, "start": start, "n_tokens": len(ids) + 1, "ids_crc32": crc}
        start += len(ids) + 1
        if i % 40 == 0:
            single = read_document_ids(spark, str(tmp_path / "ids"), 3 * i + 5).collect()
            assert [r.ids for r in single] == [[*ids, 0]]
    assert read_document_ids(spark, str(tmp_path / "ids"), 6).collect() == []
    write_token_files(table(spark, rows).limit(0), str(tmp_path / "none"), tokenizer_file(FILES[0]))
    assert read_token_index(spark, str(tmp_path / "none")).collect() == []


def test_repeated_rows_are_written_each_time(spark, tmp_path):
    docs = table(spark, ["a b", "c", None])
    write_token_files(docs.union(docs), str(tmp_path / "ids"), tokenizer_file(FILES[0]))
    found = sorted((r.start, r.doc_id) for r in read_token_index(spark, str(tmp_path / "ids")).collect())
    assert [doc_id for _, doc_id in found] == [5, 5, 8, 8, 11, 11]
    assert len(read_document_ids(spark, str(tmp_path / "ids"), 8).collect()) == 2


def test_packing_keeps_every_token(spark):
    rows, room = texts(), 256
    pieces = pack_documents(table(spark, rows), tokenizer_file(FILES[1]), room).collect()
    whole = {3 * i + 5: [*ids, 1] for i, ids in enumerate(library_ids(FILES[1], rows))}
    sequences = {}
    for p in pieces:
        ids = whole[p.doc_id][p.start : p.start + p.length]
        assert p.start == p.piece * room and len(ids) == p.length
        assert p.ids_crc32 == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    total = sum(map(len, whole.values()))
    assert sum(p.length for p in pieces) == total
    for held in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(held)]).tolist()]
        assert [at for at, _ in sorted(held)] == ends[:-1] and ends[-1] <= room
    assert len(sequences) <= -(-total // room) + 1
    assert pack_documents(table(spark, rows).limit(0), tokenizer_file(FILES[1])).collect() == []


def test_search_saves_sequences():
    rng = random.Random(1)
    cases = [[rng.randint(5, 60) for _ in range(rng.randint(10, 60))] for _ in range(300)]
    searched = [len(pack(c, 100)) for c in cases]
    best_fit = [len(packing.best_fit(c, 100)[0]) for c in cases]
    assert all(a <= b for a, b in zip(searched, best_fit)) and sum(searched) < sum(best_fit)
    assert pack([], 5) == []


def test_search_goes_past_sequences_that_are_alike():
    lengths = [2056, 1040, 1032] * 60 + [1008] * 120
    packed = pack(lengths, 4096)
    assert sorted(i for held in packed for i in held) == list(range(len(lengths)))
    assert len(packed) == 90 and all(sum(lengths[i] for i in held) <= 4096 for held in packed)


def test_search_ends_without_steps_or_with_fewest_sequences():
    def subsets(held):
        return [s for n in range(3) for s in itertools.combinations(held, n)]

    rng = random.Random(2)
    ended = 0
    for _ in range(150):
        lengths = [rng.randint(20, 60) for _ in range(rng.randint(8, 40))]
        packed = [[lengths[i] for i in held] for held in pack(lengths, 100)]
        if len(packed) > packing.fewest(lengths, 100):
            ended += 1
            for donor, other in itertools.permutations(packed, 2):
                gains = [sum(g) - sum(t) for g in subsets(donor) for t in subsets(other) if len(g) + len(t) < 4]
                assert sum(donor) > sum(other) or not any(0 < gain <= 100 - sum(other) for gain in gains)
    assert ended
