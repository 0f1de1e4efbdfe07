"""What the random field finds beyond the patterns. All numbers here are invented for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from stocksight.llm import personal


@pytest.fixture(scope="module")
def weights():
    notes = [f"mail ann.{n}@example.org or +49 30 12345{n:02}, {n} items of 20{n:02}, host 10.0.{n}.7" for n in range(40)]
    return personal.train([p for t in notes for p in personal.labelled_places(t)] + personal.made_up_places())


def card(form: str, draw: np.random.Generator) -> str:
    """``form`` with digits that pass the checksum."""
    digits = "".join(str(draw.integers(1, 10)) if c == "#" else c for c in form[:-1])
    return next(digits + str(d) for d in range(10) if personal.passes_luhn(personal.digits_of(digits + str(d))))


def test_forms_that_neither_patterns_nor_examples_hold(weights):
    """Precision and recall on phone and card forms that were not learned from, among dates, amounts and codes."""
    draw = np.random.default_rng(4)
    right = wrong = missed = 0
    for _ in range(60):
        fill = lambda form: "".join(str(draw.integers(1, 10)) if c == "#" else c for c in form)
        wanted = {("phone_likely", fill("(0##) ### ## ##")), ("phone_likely", fill("(###) ### ####")), ("card_likely", card("###### ########", draw))}
        (_, first), (_, second), (_, third) = sorted(wanted, key=lambda w: (w[0] == "card_likely", w[1]))
        text = (
            f"Please call {first} today. In {fill('20##')} we sold {fill('#,###')} units for {fill('###.##')} each. "
            f"My mobile: {second}; lot {fill('####-##')}, due {fill('2#/0#/20##')}. She paid by card {third} at noon, page {fill('##-##')}."
        )
        assert not personal.match_patterns(text)
        found = {(kind, text[a:b]) for kind, a, b in personal.find_personal_data(text, weights)}
        right, wrong, missed = right + len(found & wanted), wrong + len(found - wanted), missed + len(wanted - found)
    assert right / (right + wrong) > 0.9, (right, wrong, missed)
    assert right / (right + missed) > 0.9, (right, wrong, missed)


def test_search_equals_all_segmentations():
    """The chosen spans have the highest sum of scores among all ways to cut a place."""
    draw = np.random.default_rng(6)
    for _ in range(60):
        text = "".join(draw.choice(list("a1 2.@(-"), 7)) + "5"
        lattice = personal.Lattice(text, 0, len(text))
        weights = draw.normal(size=(lattice.inputs.shape[1], 4))
        scores = dict(zip(lattice.edges, lattice.scores(weights).max(axis=1)))
        n = len(lattice.tokens)

        def best(i: int) -> float:
            return 0.0 if i == n else max(scores[i, j] + best(j) for j in range(i + 1, n + 1))

        rows = {(lattice.tokens[i][0], lattice.tokens[j - 1][1]): k for k, (i, j) in enumerate(lattice.edges)}
        every = lattice.scores(weights)
        chosen = sum(every[rows[a, b], personal.KINDS.index(kind)] for kind, a, b in lattice.best(weights))
        assert chosen == pytest.approx(best(0))
