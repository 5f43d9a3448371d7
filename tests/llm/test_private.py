import re

from loomrec.llm.private import KINDS, masked, private_spans, span_list
from tests.llm.corpus import by_id, table, texts

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    for kind in KINDS:
        for m in re.finditer(BASE[kind], text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            odd, even = digits[-1::-2], digits[-2::-2]
            luhn = sum(map(int, odd)) + sum(sum(map(int, str(2 * int(d)))) for d in even)
            if {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 16 <= len(digits) <= 19 and luhn % 10 == 0,
                "phone": 8 <= len(digits) <= 15,
            }[kind]:
                yield f"{kind}:{m.start()}:{m.end()}"


def test_base_patterns(spark):
    # Made-up addresses and numbers, whole and damaged.
    parts = ["a@b.c", "_d@e.f-g.h", "x@y", "1.2.3.4", "1.2.3.4.5.6.7.8", "999.1.1.1", "0001.2.3.255", "4539 5787 6362 1486", "4539578763621486"]
    parts += ["4539578763621487", "12 4539-5787-6362-1486", "+1 (202) 555-0143", "+12", "++44 20 7946 0958.", "5", "é🙂", "0" * 3000, "a" * 3000 + "@"]
    rows = [a + s + b for a in parts for b in parts for s in ("", " ", ", ")] + texts() + [" ".join(parts * 40)]
    found = by_id(private_spans(table(spark, rows)).select("doc_id", span_list("base").alias("base"), span_list("spans").alias("spans")))
    for i, text in enumerate(rows):
        row = found[3 * i + 5]
        assert row["base"].split(",") == (list(plain_spans(text)) or [""]), text
        assert set(row["base"].split(",")) <= {*row["spans"].split(","), ""}


def test_context_reveals_unseen_identifiers(spark):
    # Made-up numbers: fifteen full ones teach the words before them, the last two lack the plus sign.
    rows = [f"please call me on +1 (202) 555-{n:04} soon, order 77{n:04}1" for n in range(15)]
    rows += ["do call me on 2025550999 today", "order 2025550999", "the sum was 123456 in all"]
    found = by_id(private_spans(table(spark, rows)).select("doc_id", span_list("spans").alias("spans")))
    assert found[3 * 15 + 5]["spans"] == "phone:14:24"
    assert found[3 * 17 + 5]["spans"] == ""
    assert found[5]["spans"] == "phone:18:35"


def test_context_reveals_grouped_numbers(spark):
    # Made-up numbers: the full ones teach the words before them, the others lack the plus sign.
    rows = [f"please call me on +1 (202) 555-{n:04} soon" for n in range(60)]
    numbers = ["06 12 34 56 78", "202 555 0143", "(202) 555-0143", "202.555.0143", "0(20)7946-0958", "2025550143"]
    rows += [f"do call me on {number}{end}" for number in numbers for end in ("", " today", ", or 9x")]
    rows += ["do call me on (06 12 34 56 78)", "do call me on 12 34 x", "we sold 06 98 76 54 32", "do call me on 12. 34567", "x5 06 12 34 56 78"]
    found = by_id(private_spans(table(spark, rows)).select("doc_id", span_list("spans").alias("spans")))
    spans = [found[3 * i + 5]["spans"] for i in range(60, len(rows))]
    assert spans == [f"phone:14:{14 + len(n)}" for n in numbers for _ in range(3)] + ["phone:15:29", "", "", "", "phone:3:17"]


def test_found_identifiers_reveal_further_contexts(spark):
    # Made-up numbers: known ones teach "call me on", what stands there teaches "hotline number".
    rows = [f"call me on +1 (202) 555-{n:04} soon" for n in range(80)]
    rows += [f"call me on 20255501{n}, hotline number 20255501{n}" for n in range(10, 25)]
    rows += ["our hotline number 2025550999", "order 2025550998"]
    found = by_id(private_spans(table(spark, rows)).select("doc_id", span_list("spans").alias("spans")))
    assert [found[3 * i + 5]["spans"] for i in range(94, len(rows))] == ["phone:11:21,phone:38:48", "phone:19:29", ""]


def test_masked_text_and_empty_table(spark):
    docs = table(spark, ["é a@b.c and 1.2.3.4.", "none", None])
    text = docs.join(private_spans(docs), "doc_id").select("doc_id", masked("text", "spans").alias("text"))
    assert {k: r["text"] for k, r in by_id(text).items()} == {5: "é <email> and <ip>.", 8: "none", 11: None}
    assert private_spans(docs.limit(0)).collect() == []
