"""Each stage of the corpus pipeline on planted rows. All texts and the password are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from stocksight.llm.tables import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, row long"
STAGES = dict(corpus_pipeline.STAGES)


def prose(seed: int, words: int, letters: int = 6) -> str:
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list("aeiourstlnm"), letters)) for _ in range(words))


@pytest.fixture(scope="module")
def result(spark):
    """The documents before and after each stage, by doc_id."""
    base = prose(1, 200)
    shared = prose(2, 51, letters=4)
    texts = {i: prose(10 + i, 150) for i in range(60)}
    texts[100], texts[101] = base, base + " end"
    texts[102], texts[103] = f"{prose(3, 90)} {shared} {prose(4, 90)}", f"{prose(5, 90)} {shared} {prose(6, 90)}"
    texts[104] = prose(7, 80) + " password: Xk29fLq0aTz81 " + prose(8, 40)
    texts[105] = "too short"
    texts[106] = None
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or ""), i % 2 == 0, 7) for i, t in texts.items()], SCHEMA)
    tables = [docs]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(stored(stage(spark, tables[-1], ""), "pipeline-test"))
    return [t.collect() for t in tables], [t.columns for t in tables]


def by_id(rows):
    return {r["doc_id"]: r for r in rows}


def test_stages_decide_and_keep_the_rest(result):
    (given, good, single, cut, masked, packed), columns = result
    assert all(c == columns[0] for c in columns[:-1])
    assert {r["doc_id"] for r in given} - {r["doc_id"] for r in good} == {105, 106}
    assert {r["doc_id"] for r in good} - {r["doc_id"] for r in single} == {101}
    before, after = by_id(single), by_id(cut)
    assert {i for i in before if before[i]["text"] != after[i]["text"]} == {102, 103}
    assert all(prose(2, 51, letters=4) not in after[i]["text"] for i in (102, 103))
    assert after[102]["n_chars"] == len(after[102]["text"])
    assert [i for i, r in by_id(masked).items() if r["text"] != after[i]["text"]] == [104]
    assert "Xk29fLq0aTz81" not in by_id(masked)[104]["text"]
    # Other columns come through, also those with names that stages use themselves.
    assert all((r["kept"], r["row"]) == (r["doc_id"] % 2 == 0, 7) for r in masked)


def test_packing_fills_sequences_without_gaps(result):
    packed = sorted(result[0][-1], key=lambda r: (r["sequence_id"], r["offset"]))
    at = 0
    for r in packed:
        assert (r["sequence_id"], r["offset"]) == divmod(at, 1024)
        at += r["length"]
    assert {r["doc_id"] for r in packed} == {r["doc_id"] for r in result[0][-2]}
