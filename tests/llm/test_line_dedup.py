"""Passages inside lines are found by their sentences."""

from __future__ import annotations

import random

from larkspur.llm.line_dedup import dedup_lines

# Invented sentences, more than fifty words in all.
PASSAGE = (
    "The ferry leaves the old harbour at seven every morning and takes an hour to reach the island. "
    'Few people live there now, but "the lighthouse still works!" '
    "Visitors bring their own food and water because the only shop closed many years ago. Nobody has missed it since then, as far as anyone knows."
)


def test_passage_inside_one_line_goes(spark):
    assert len(PASSAGE.split()) > 50
    texts = [
        f"First came this. {PASSAGE} Then more.", f"Another text starts here. {PASSAGE} It goes on.\n\n  And ends. ", f"{PASSAGE}\nOnly the end is new.",
        "By J. R. R. Ames of the U.S. A. F. here", "Also J. R. R. Ames of the U.S. A. F. there", "\n One.  Two.\tThree words. \n", "一二。三四。五六。七", "八九。一二。三四。五六。十",
    ]
    found = {r["doc_id"]: r["text"] for r in dedup_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found[1] == "Another text starts here. It goes on.\n\n  And ends. "
    assert found[2] == "Only the end is new."
    assert found[7] == "八九。十"
    assert all(found[i] == texts[i] for i in (0, 3, 4, 5, 6))


def plain_dedup(texts):
    """Lines left of each text, window by window; later copies of a window go, but for what the first one covers."""
    first, gone = {}, {i: set() for i in range(len(texts))}
    for i, text in enumerate(texts):
        lines = [line.strip() for line in text.split("\n")]
        for at in range(len(lines) - 2):
            window = tuple(lines[at : at + 3])
            if not any(window):
                continue
            if window not in first:
                first[window] = (i, at)
                continue
            doc, start = first[window]
            gone[i] |= {p for p in range(at, at + 3) if doc != i or p >= start + 3}
    return [[line for p, line in enumerate(text.split("\n")) if p not in gone[i]] for i, text in enumerate(texts)]


def test_random_lines(spark):
    rng = random.Random(9)
    texts = ["\n".join(rng.choices(["a", "b", "cc", " a ", "", "d e"], k=rng.randrange(1, 14))) for _ in range(150)] + ["x\ny\nz"] * 60
    found = dedup_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)).collect()
    expected = plain_dedup(texts)
    for r in found:
        kept = expected[r["doc_id"]]
        assert r["n_lines"] == texts[r["doc_id"]].count("\n") + 1
        assert r["n_removed"] == r["n_lines"] - len(kept), (texts[r["doc_id"]], r["text"])
        assert r["text"] == "\n".join(kept), (texts[r["doc_id"]], kept)
