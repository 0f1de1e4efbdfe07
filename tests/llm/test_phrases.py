"""Later copies of phrases, against a plain search over all windows. All texts are made up for the test."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest

from stocksight.llm import phrases

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_removal(docs, words):
    """doc_id, n_words, n_removed and text left, for (doc_id, text) rows in ascending order."""
    seen, out = {}, []
    split = [(d, WORD.findall(t or "")) for d, t in docs]
    for doc_id, found in split:
        gone = np.zeros(len(found), bool)
        for i in range(len(found) - words + 1):
            if seen.setdefault(tuple(found[i : i + words]), (doc_id, i)) != (doc_id, i):
                gone[i : i + words] = True
        out.append((doc_id, len(found), int(gone.sum()), " ".join(w for w, g in zip(found, gone) if not g)))
    return out


def some_texts():
    draw = np.random.default_rng(11)
    vocabulary = [f"mot{i}é" if i % 7 else f"w{i}," for i in range(400)]
    fresh = lambda n: draw.choice(vocabulary, n).tolist()
    shared = [fresh(60), fresh(20), fresh(19), fresh(25)]
    texts = [" ".join(fresh(30) + shared[i % 4] + fresh(5) + shared[(i * 3) % 4][2:]) for i in range(24)]
    texts += [texts[3], texts[3].replace(" ", "\n", 9), "na " * 90, "na " * 19, "", None, " \t ", " ".join(fresh(9) * 8)]
    # Every text around this passage differs, so its anchors have many kinds of texts.
    return texts + [" ".join(fresh(12) + shared[3][:21] + fresh(12)) for _ in range(12)]


@pytest.mark.parametrize("crowd", [2, 62])
def test_equals_a_search_over_all_windows(spark, monkeypatch, crowd):
    monkeypatch.setattr(phrases, "SHARD_TEXTS", 20)
    monkeypatch.setattr(phrases, "SHARE_TEXTS", 15)
    docs = list(enumerate(some_texts(), start=5))
    given = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = phrases.remove_later_copies(given, crowd=crowd)
    assert sorted(map(tuple, got.collect())) == plain_removal(docs, 20)


def test_odd_rows(spark):
    """Repeated rows are one document; a NULL doc_id comes first; clashing columns don't matter."""
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text, 1, 2), (7, text + " end", 1, 2), (7, text + " end", 1, 2), (8, None, 1, 2), (9, "new " + text, 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int, start int")
    got = [tuple(r) for r in phrases.remove_later_copies(docs).orderBy("doc_id").collect()]
    assert got == [(None, 30, 0, text), (7, 31, 30, "end"), (7, 31, 30, "end"), (8, 0, 0, ""), (9, 31, 30, "new")]
    assert phrases.remove_later_copies(docs.limit(0)).collect() == []


def test_corpus_of_the_test_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    got = phrases.remove_later_copies(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == plain_removal([tuple(r) for r in docs], 20)
    assert phrases.remove_corpus_phrases(spark, folder).count() == len(docs)


def test_stretches_are_shuffled_once(spark, monkeypatch):
    plans, keep = [], phrases.stored

    def noted(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(df, *args)

    monkeypatch.setattr(phrases, "stored", noted)
    docs = spark.createDataFrame(list(enumerate(some_texts())), "doc_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # large tables aren't broadcast either
        phrases.remove_later_copies(docs)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sum(plan.count("hashpartitioning(anchor") for plan in plans) == 1
