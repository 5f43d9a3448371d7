import hashlib

import pytest

from loomrec.llm.substrings import repeated_words
from tests.llm.corpus import WORD, by_id, table, texts


@pytest.mark.parametrize("window", [50, 7])
def test_removes_what_earlier_documents_hold(spark, window):
    rows = texts()
    found = by_id(repeated_words(table(spark, rows), window))
    seen, removed = set(), 0
    for i, text in enumerate(rows):
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + window]) for k in range(len(words) - window + 1)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(window)}
        seen.update(windows)
        row = found.pop(3 * i + 5)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (row["n_words"], row["n_removed"], row["kept_text"]) == (len(words), len(gone), kept)
        assert row["kept_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
        assert {k for s in row["spans"] for k in range(s.start, s.end)} == gone
        removed += len(gone)
    assert not found and removed > 1000


def test_empty_table(spark):
    assert repeated_words(table(spark, ["a"]).limit(0)).collect() == []
