"""Personal data in texts, found by a semi-Markov conditional random field.

Places with digits or an at sign are cut into tokens. Every run of a few tokens
is a candidate span, scored as a whole for each type of personal data: its
count of digits, its separators, its checksum, what stands beside it. Dynamic
programming then picks boundaries and types together, so that the spans chosen
for a place fit best in sum. The weights are learned from two sorts of places: those of the
corpus, labelled by the strict patterns below, and made-up ones with looser forms, such as phone numbers
without a country code and cards of 13 to 15 digits. Spans that match a pattern are always kept.

Texts are read whole. Words of more than ``WORD`` characters are scored in pieces of that length, so
the model finds no span that crosses from one piece into the next; the patterns do.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import exp, log1p
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from stocksight.llm import spans as span
from stocksight.llm.spans import SPANS, Span
from stocksight.llm.tables import read_documents

KINDS = ("email", "ip", "card", "phone")
LIKELY = "_likely"  # marks spans that only the model reports
ALL_KINDS = (*KINDS, *[f"{kind}{LIKELY}" for kind in KINDS])
LONGEST = 12  # tokens in a candidate span
WORD = 64  # characters of a word that a place takes in

# An address is found from its at sign; the part before it is read backwards.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

SEED = re.compile(r"[0-9@]")
PLACE = re.compile(rf"\S{{1,{WORD}}}(?: (?=\S{{0,{WORD}}}[0-9@])\S{{1,{WORD}}})*")
TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|\S")
NUMBER = re.compile(r"[0-9]+")
YEAR = re.compile(r"(?:19|20)[0-9]{2}")
WORDS_BEFORE = re.compile(r"[^\W\d_]+")
NEARBY = 24  # characters before a span in which a word can tell its kind

# Words that announce a phone number or a card number.
PHONE_WORDS = frozenset("call cell dial fax mobile phone tel telephone telefon téléphone teléfono".split())
CARD_WORDS = frozenset("amex card carte karte mastercard tarjeta visa".split())

# Made-up forms to learn from; # stands for any digit.
LOOSE_PHONES = ("(###) ###-####", "###-###-####", "0## ### ####", "0##/#######", "00## ## #######", "0#.##.##.##.##")
LOOSE_CARDS = ("#### ###### #####", "###############", "#### #### #### ##", "#############")
OTHER_NUMBERS = (
    "20##-0#-1#", "1#.0#.20##", "19##-19##", "##,###.##", "#.##.#", "978-#-###-#####-#", "############", "### ### ###", "########", "##:##",
)


class Place(NamedTuple):
    """A place to learn from: ``text[start:end]``, and the spans of personal data in it."""

    text: str
    start: int
    end: int
    spans: list[Span]


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Checksum of card numbers: every second digit from the right counts double."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def match_patterns(text: str) -> list[Span]:
    """Spans that follow a strict pattern, by kind and start."""
    found: list[Span] = []
    end = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            end = m.end()
            found.append(("email", start, end))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in CARD.finditer(text):
        if 16 <= len(digits := digits_of(m[0])) <= 19 and passes_luhn(digits):
            found.append(("card", m.start(), m.end()))
    for m in PHONE.finditer(text):
        if 8 <= len(digits_of(m[0])) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


def places(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of words with digits or an at sign."""
    at = 0
    while seed := SEED.search(text, at):
        start = seed.start()
        while start > at and seed.start() - start < WORD and not text[start - 1].isspace():
            start -= 1
        at = PLACE.match(text, start).end()
        yield start, at


def describe(text: str, start: int, end: int) -> list[float]:
    """Features of a whole candidate span."""
    part, digits = text[start:end], digits_of(text[start:end])
    n = len(digits)
    numbers = part.split(".")
    plain = all(c in "0123456789 ().+-" for c in part)
    name, _, domain = part.partition("@")
    beside = (text[start - 1 : start] or " ") + (text[end : end + 1] or " ")
    groups = NUMBER.findall(part)
    before = {w.lower() for w in WORDS_BEFORE.findall(text[max(0, start - NEARBY) : start])[-2:]}
    goes_on = text[max(0, start - 2) : start].strip(" .-/")[-1:].isdigit() or text[end : end + 2].strip(" .-/")[:1].isdigit()
    dialled = all(c in "0123456789 ()./+-" for c in part)
    return [
        1.0,
        float(bool(name) and "." in domain.strip(".") and " " not in part and "@" not in domain),
        float(len(numbers) == 4 and all(x.isascii() and x.isdigit() and len(x) <= 3 and int(x) <= 255 for x in numbers)),
        float(plain and 16 <= n <= 19 and passes_luhn(digits)),
        float(plain and 16 <= n <= 19),
        float(plain and 8 <= n <= 15),
        float(part[0] == "+"),
        float(n < 8),
        float(plain),
        float(part[0].isalnum() or part[0] in "+("),
        float(part[-1].isalnum()),
        float(beside[0].isalnum() or beside[1].isalnum()),
        float(not before.isdisjoint(PHONE_WORDS)),
        float(not before.isdisjoint(CARD_WORDS)),
        float(plain and 13 <= n <= 15 and len(groups) <= 4 and passes_luhn(digits)),
        float(dialled and 9 <= n <= 13 and 2 <= len(groups) <= 5),
        float(dialled and n >= 9 and part[0] in "(0"),
        float(part.count("(") != part.count(")")),
        float(n <= 8 and any(YEAR.fullmatch(g) for g in groups)),
        float(goes_on),
    ]


def log_sum(a: float, b: float) -> float:
    """log(exp(a) + exp(b)), where at most ``a`` is infinite."""
    return max(a, b) + log1p(exp(-abs(a - b)))


class Lattice:
    """Candidate spans of one place: (first token, token after, features)."""

    def __init__(self, text: str, start: int, end: int):
        self.tokens = [m.span() for m in TOKEN.finditer(text, start, end)]
        n = len(self.tokens)
        self.edges = [(i, j) for j in range(1, n + 1) for i in range(max(0, j - LONGEST), j)]
        self.inputs = np.array([describe(text, self.tokens[i][0], self.tokens[j - 1][1]) for i, j in self.edges])
        self.outside = np.array([0.0 if j - i == 1 else -np.inf for i, j in self.edges])

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Score of each edge for each kind; the last column leaves a single token unlabelled, at no cost."""
        return np.column_stack([self.inputs @ weights, self.outside])

    def best(self, weights: np.ndarray) -> list[Span]:
        """The spans of the segmentation with the highest sum of scores."""
        scores = self.scores(weights)
        kinds, tops = scores.argmax(axis=1), scores.max(axis=1)
        reach = [0.0] + [-np.inf] * len(self.tokens)
        came: list[tuple[int, int]] = [(0, 0)] * len(reach)
        for (i, j), kind, top in zip(self.edges, kinds.tolist(), tops.tolist()):
            if reach[i] + top > reach[j]:
                reach[j], came[j] = reach[i] + top, (i, kind)
        found, j = [], len(self.tokens)
        while j:
            i, kind = came[j]
            if kind < len(KINDS):
                found.append((KINDS[kind], self.tokens[i][0], self.tokens[j - 1][1]))
            j = i
        return found[::-1]

    def expected(self, weights: np.ndarray) -> np.ndarray:
        """Chance of each edge and kind over all segmentations."""
        scores = self.scores(weights)
        sums = np.logaddexp.reduce(scores, axis=1).tolist()
        forward = [0.0] + [-np.inf] * len(self.tokens)
        backward = [-np.inf] * len(self.tokens) + [0.0]
        for (i, j), s in zip(self.edges, sums):
            forward[j] = log_sum(forward[j], forward[i] + s)
        for (i, j), s in zip(reversed(self.edges), reversed(sums)):
            backward[i] = log_sum(backward[i], backward[j] + s)
        ends = np.array([forward[i] + backward[j] for i, j in self.edges])
        return np.exp(scores[:, :-1] + (ends - forward[-1])[:, None])


EXAMPLES = T.ArrayType(T.StructType().add("text", "string").add("start", "integer").add("end", "integer").add("spans", SPANS))
EXAMPLES_ARROW = to_arrow_type(EXAMPLES)


def _example(place: Place) -> dict:
    return {**place._asdict(), "spans": [dict(zip(("kind", "start", "end"), s)) for s in place.spans]}


def labelled_places(text: str, longest: int = 256) -> Iterator[Place]:
    """The places of a text, cut after ``longest`` characters, with their pattern matches as labels."""
    found = match_patterns(text)
    for start, end in places(text):
        end = min(end, start + longest)
        first = max(0, start - NEARBY)
        inside = [(kind, a - first, b - first) for kind, a, b in found if start <= a and b <= end]
        yield Place(text[first : end + 2], start - first, end - first, inside)


def made_up_places(count: int = 60, seed: int = 1) -> list[Place]:
    """Places with invented numbers: ``count`` loose phone numbers, as many cards, and three times as many other numbers."""
    draw = np.random.default_rng(seed)
    made = []
    for kind, forms, announced, copies in (
        ("phone", LOOSE_PHONES, PHONE_WORDS, count),
        ("card", LOOSE_CARDS, CARD_WORDS, count),
        (None, OTHER_NUMBERS, (), 3 * count),
    ):
        for k in range(copies):
            number = "".join(str(draw.integers(10)) if c == "#" else c for c in forms[k % len(forms)])
            if kind == "card":
                number = next(n for n in (f"{number[:-1]}{d}" for d in range(10)) if passes_luhn(digits_of(n)))
            word = draw.choice(sorted(announced)) if announced and draw.random() < 0.7 else "since"
            text = f"and {word} {number} then"
            start = text.index(number)
            end = start + len(number)
            made.append(Place(text, start, end, [(kind, start, end)] if kind else []))
    return made


def train(examples: list[Place], rounds: int = 30, rate: float = 0.5) -> np.ndarray:
    """Fit the weights to labelled places, by the gradient of the log-likelihood."""
    lattices = []
    for place in examples:
        truth = {(a, b): KINDS.index(kind) for kind, a, b in place.spans}
        lattice = Lattice(place.text, place.start, place.end)
        labels = np.zeros((len(lattice.edges), len(KINDS)))
        for row, (i, j) in enumerate(lattice.edges):
            kind = truth.get((lattice.tokens[i][0], lattice.tokens[j - 1][1]))
            if kind is not None:
                labels[row, kind] = 1
        lattices.append((lattice, labels))
    order = np.random.default_rng(0).permutation(len(lattices))
    weights = np.zeros((len(describe("0", 0, 1)), len(KINDS)))
    weights[0] = -4.0  # most spans are nothing
    steps = np.full_like(weights, 1e-6)
    for _ in range(rounds):
        for k in range(0, len(order), 20):
            slope = -0.01 * weights
            for lattice, labels in (lattices[i] for i in order[k : k + 20]):
                slope += lattice.inputs.T @ (labels - lattice.expected(weights))
            steps += slope**2
            weights += rate * slope / np.sqrt(steps)
    return weights


def find_personal_data(text: str, weights: np.ndarray) -> list[Span]:
    """Pattern matches, and the model's spans that touch none of them, by kind and start."""
    found = match_patterns(text)
    taken = np.zeros(0, bool)
    if found:
        taken = np.zeros(len(text) + 1, bool)
        for _, a, b in found:
            taken[a:b] = True
    for start, end in places(text):
        chosen = Lattice(text, start, end).best(weights)
        found += [(f"{kind}{LIKELY}", a, b) for kind, a, b in chosen if not taken[a:b].any()]
    return sorted(found, key=lambda s: (ALL_KINDS.index(s[0]), s[1]))


def fit_personal_data(docs: DataFrame, sample: int = 2000, per_document: int = 5, most_places: int = 400) -> np.ndarray:
    """Train on made-up places and on places of a bounded sample of ``docs``.

    The sample takes the ``sample`` documents with digits whose doc_id hashes lowest. Of each it takes the first
    ``per_document`` places with pattern matches and as many without; of all these, ``most_places`` of either sort
    are learned from. An empty table leaves the made-up places.
    """
    with_digits = docs.where(F.col("text").rlike("[0-9@]")).select("doc_id", F.xxhash64("doc_id").alias("h"))
    chosen = with_digits.orderBy("h", "doc_id").limit(sample).select("doc_id").distinct()

    @F.arrow_udf(EXAMPLES)
    def examples(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            sorts: tuple[list[Place], list[Place]] = ([], [])
            for place in labelled_places(text.as_py()):
                if len(sort := sorts[bool(place.spans)]) < per_document:
                    sort.append(place)
                elif min(map(len, sorts)) == per_document:
                    break
            rows.append([_example(p) for sort in sorts for p in sort])
        return pa.array(rows, EXAMPLES_ARROW)

    texts = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "text")
    found = texts.select(F.xxhash64("doc_id").alias("h"), "doc_id", F.explode(examples("text")).alias("p")).collect()
    found.sort(key=lambda r: (r["h"], r["doc_id"], r["p"]["start"], r["p"]["text"]))
    known = [Place(p["text"], p["start"], p["end"], [tuple(s) for s in p["spans"]]) for _, _, p in found]
    with_data, without = [p for p in known if p.spans], [p for p in known if not p.spans]
    return train(with_data[:most_places] + without[:most_places] + made_up_places())


def scan_personal_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id and ``spans`` of every row; NULL counts as empty, other columns are ignored."""

    @F.arrow_udf(SPANS)
    def personal_spans(texts: pa.Array) -> pa.Array:
        return span.to_arrow([find_personal_data(t.as_py() or "", weights) for t in texts])

    return docs.select("doc_id", personal_spans(F.col("text")).alias("spans"))


def scan_corpus_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of the whole corpus: counts by kind, a digest of the pattern matches, and all spans."""
    docs = read_documents(spark, data_dir)
    spans = F.col("spans")
    base = F.col("base")
    found = scan_personal_data(docs, fit_personal_data(docs))
    return found.withColumn("base", span.only(spans, KINDS)).select(
        "doc_id",
        *[span.count(base, kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(span.rendered(base), 256).alias("base_sha256"),
        span.rendered(spans).alias("spans"),
    )
