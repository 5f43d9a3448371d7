import hashlib
import re

import numpy as np

from loomrec.llm.infilling import UnitEnds, fill_in_middle, restored, white_bytes
from tests.llm.corpus import by_id, table, texts

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# Made-up texts that hold the marks themselves, or look as if they did.
MARKED = ["a <P> b", "<S>", "x<M>y", "<P <S <M", "< P>" * 50, "\x00\x80\t\x85 \x1f!\x0e", "  \r\n", "end \x0b", "\x08\x09\x0d\x0e" * 9]


def expected(doc_id: int, text: str) -> dict:
    units = UNIT.findall(text)
    assert "".join(units) == text
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    row = {"doc_id": doc_id, "n": len(units), "form": "plain", "prefix_chars": None, "middle_chars": None, "output": text}
    if text and not re.search("<[PSM]>", text) and h[2] % 100 < 50:
        one, two = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(units[:one]), "".join(units[one:two]), "".join(units[two:])
        if h[3] % 100 < 80:
            row |= {"form": "spm", "output": f"<S>{suffix}<P>{prefix}<M>{middle}"}
        else:
            row |= {"form": "psm", "output": f"<P>{prefix}<S>{suffix}<M>{middle}"}
        row |= {"prefix_chars": len(prefix), "middle_chars": len(middle)}
    return row


def test_texts_are_cut_at_units_and_can_be_restored(spark):
    rows = [*texts(), *MARKED * 4]
    cut = fill_in_middle(table(spark, rows))
    found = by_id(cut.select("*", restored().alias("restored")))
    assert len(found) == len(rows)
    for i, text in enumerate(rows):
        row = found[3 * i + 5]
        assert row.pop("restored") == (text or "")
        assert row == expected(3 * i + 5, text or "")
    assert {r["form"] for r in found.values()} == {"plain", "psm", "spm"}


def test_every_byte_is_told_apart():
    every = np.arange(256, dtype=np.uint8)
    for shift in range(8):
        words = np.roll(every, shift).view("<u8")
        marked = white_bytes(words).view(np.uint8)
        assert np.array_equal(marked == 0x80, np.isin(np.roll(every, shift), list(b" \t\n\x0b\x0c\r")))
        assert set(marked) == {0, 0x80}


def test_every_unit_is_found():
    rows = [t.encode() for t in [*(t or "" for t in texts(3)), *MARKED]]
    ends = UnitEnds(rows)
    units = [UNIT.findall(t.decode()) for t in rows]
    assert ends.counts().tolist() == [len(u) for u in units]
    for share in (0, 0.2, 0.7, 1):
        taken = [int(share * len(u)) for u in units]
        assert ends.after(np.array(taken)).tolist() == [len("".join(u[:n]).encode()) for u, n in zip(units, taken)]


def test_repeated_rows_and_empty_table(spark):
    docs = table(spark, ["a b c d", None])
    both = fill_in_middle(docs.union(docs))
    assert both.count() == 4 and both.distinct().count() == 2
    assert fill_in_middle(docs.limit(0)).collect() == []
