"""Small made-up corpora with odd rows, and plain versions of what the operators compute."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Columns that operators use inside; a table that has them too must not disturb them.
CLASHING = ("anchor", "part", "copy", "band", "digest", "group", "start", "component", "ids", "kind")


def texts(seed: int = 1) -> list[str | None]:
    """Random sentences, exact and near copies, shared passages, very short, long, empty and null texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeiou", k=rng.randint(1, 6))) for _ in range(400)] + ["é", "straße,", "日本", "🙂", "X"]
    words = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, base = words(90), words(150)
    out: list[str | None] = [None, "", " \n\t", "one", "One", "a b", "a  b", "ß " * 4000, "x" * 5000, passage, passage[:-30]]
    for _ in range(40):
        out.append(words(rng.randint(1, 200)))
    for _ in range(12):
        out.append(f"{words(rng.randint(0, 60))} {passage}\n{words(rng.randint(0, 60))}")
    for _ in range(25):
        edited = base.split()
        for _ in range(rng.randint(0, 6)):
            edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
        out.append(" ".join(edited))
    out += [t and t.replace(" ", "\n", 3) for t in rng.choices(out, k=15)] + rng.choices(out, k=15)
    rng.shuffle(out)
    return out


def table(spark, rows: list[str | None]):
    """``rows`` as documents with growing ids and columns whose names clash."""
    schema = "doc_id long, text string, " + ", ".join(f"{c} string" for c in CLASHING)
    data = [(3 * i + 5, text, *["?"] * len(CLASHING)) for i, text in enumerate(rows)]
    return spark.createDataFrame(data[::-1], schema).repartition(5)


def by_id(df) -> dict[int, dict]:
    """The rows of ``df`` by ``doc_id``, each of which occurs once."""
    rows = [r.asDict() for r in df.collect()]
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def shingles(text: str | None) -> set[tuple[str, ...]]:
    """Distinct runs of five words, A-Z folded."""
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
