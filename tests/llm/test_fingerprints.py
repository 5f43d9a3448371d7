import hashlib

import numpy as np

from loomrec.llm.fingerprints import fingerprint_documents, fingerprints
from tests.llm.corpus import by_id, shingles, table, texts


def test_edited_texts_and_likeness(spark):
    rows = texts()
    found = by_id(fingerprint_documents(table(spark, rows)))
    assert len(found) == len(rows)
    errors = []
    for i, text in enumerate(rows):
        text, after = text or "", rows[(i + 1) % len(rows)] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        row = found[3 * i + 5]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["fingerprint"] == fingerprints([text.encode()])[0].tobytes().hex()
        for other, near in ((edited, row["near_edited"]), (after, row["near_next"])):
            a, b = shingles(text), shingles(other)
            errors.append(near - (len(a & b) / len(a | b) if a or b else 1))
            if a == b:
                assert near == 1
    assert np.sqrt(np.mean(np.square(errors))) < 0.06


def test_one_document_and_none(spark):
    docs = table(spark, ["a b c"])
    assert fingerprint_documents(docs).first().near_next == 1
    assert fingerprint_documents(docs.limit(0)).collect() == []
