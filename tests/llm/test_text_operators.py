"""Text corpus operators against brute force, library results and round trips. All texts are made up for the test."""

from __future__ import annotations

import base64
import json
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stocksight.llm import bpe, credentials, fingerprints, idfiles, language, neardup, packing, personal, quality, repeats
from stocksight.llm import suffixes, tokens

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, start long"
WORDS = [f"w{i}x" for i in range(900)]


def passage(seed: int, words: int = 120) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


def table(spark, texts, lang="en"):
    """Rows with ids from 10 up, and columns whose names the operators use themselves."""
    return spark.createDataFrame([(10 + i, t, lang, None if i % 3 else "s", 0, None, 7) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """NULL, empty, blank, very long and repeated texts, and a repeated row."""
    docs = table(spark, [None, "", " \n ", passage(1, 30_000), passage(2), passage(2), passage(2) + " end", "a" * 3000])
    return docs.union(docs.where("doc_id = 14")).cache()


OPERATORS = {
    "fingerprints": fingerprints.fingerprint_documents,
    "next text": fingerprints.with_next_text,
    "near duplicates": neardup.group_near_duplicates,
    "packing": lambda d: packing.pack_documents(d, tokens.tokenizer_file("byte_bpe_50k.json")),
    "secrets": credentials.scan_secrets,
    "repeats": repeats.remove_repeats,
    "bpe": lambda d: bpe.encode_documents(d, tokens.tokenizer_file("byte_bpe_multi_50k.tiktoken")),
    "personal data": lambda d: personal.scan_personal_data(d, personal.fit_personal_data(d)),
    "quality": quality.apply_quality_rules,
    "language": lambda d: d.select(language.predict_language(d["text"], language.fit_languages(d))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, odd, name):
    assert len(OPERATORS[name](odd).collect()) >= odd.count()
    assert OPERATORS[name](odd.limit(0)).collect() == []


def test_suffix_array_and_common_prefixes():
    draw = np.random.default_rng(3)
    for n in [1, 2, 3, *draw.integers(4, 80, 200)]:
        data = draw.choice(np.frombuffer(b"ab\0", np.uint8), n).tobytes()
        order = suffixes.suffix_array(data, len(data) + 1)
        assert order.tolist() == sorted(range(n), key=lambda i: data[i:])
    starts = np.array([0, 4])
    assert suffixes.common_prefixes(b"abcdabXdzz", starts, 4).tolist() == [0, 2]


@pytest.mark.parametrize("group", [2, 300])
def test_repeated_bytes_match_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP_SEGMENTS", group)
    shared = passage(4, 200)
    texts = [passage(i) + chr(97 + i % 5) + shared[i:] + passage(50 + i) for i in range(8)] + ["é" * 450, None, passage(99), shared[:399]]
    data = [(t or "").encode() for t in texts]
    windows: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - 399):
            windows[d[i : i + 400]] = windows.get(d[i : i + 400], 0) + 1
    expected = {}
    for k, d in enumerate(data):
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - 399):
            if windows[d[i : i + 400]] > 1:
                gone[i : i + 400] = True
        left = bytes(b for b, g in zip(d, gone) if not g)
        expected[10 + k] = (len(d), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), left)
    rows = repeats.remove_repeats(table(spark, texts), details="cut").collect()
    assert {r["doc_id"]: (r["cut"]["n_bytes"], r["cut"]["n_removed"], r["cut"]["n_spans"], bytes(r["cut"]["kept"])) for r in rows} == expected


def test_repeats_leave_the_users_columns_alone(spark):
    """Columns with the names that the operator uses inside come back as they were."""
    names = ["row", "spans", "no_text", "kept", "n_bytes", "given", "cut", "span_row"]
    text = passage(8)
    docs = spark.createDataFrame([(1, text, *range(8)), (2, text + "!", *range(8, 16))], ["doc_id", "text", *names])
    got = repeats.remove_repeats(docs).orderBy("doc_id")
    assert got.columns == docs.columns
    assert [tuple(r) for r in got.collect()] == [(1, "", *range(8)), (2, "!", *range(8, 16))]


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 3)
    base = passage(5, 200).split()
    texts = []
    for i in range(25):
        words = list(base)
        for at in np.random.default_rng(i).choice(200, i % 9, replace=False):
            words[at] = f"new{i}"
        texts.append(" ".join(words))
    texts += [passage(i) for i in range(60, 70)] + ["One two", "one\ttwo", None]
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    label = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    rows = neardup.group_near_duplicates(table(spark, texts), words=3, percent=85).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {10 + i: 10 + c for i, c in enumerate(label)}
    assert {r["doc_id"]: r["n_shingles"] for r in rows} == {10 + i: len(s) for i, s in enumerate(sets)}


def test_token_ids_equal_the_libraries(spark):
    import tiktoken
    from tokenizers import Tokenizer

    draw = np.random.default_rng(6)
    texts = ["", "  two  blanks ", "it's\n x", "日本語　x", "a" * 700, passage(7)]
    texts += ["".join(draw.choice(list("ab 1'\n\té 　\x0bs日"), 30)) for _ in range(300)]
    codec = bpe.BytePairCodec(tuple(bpe.read_ranks(tokens.tokenizer_file("byte_bpe_multi_50k.tiktoken"))))
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    ids = codec.encode(pa.array(texts))
    assert [np.frombuffer(x, "<u4").tolist() for x in ids.to_pylist()] == [known.encode_ordinary(t) for t in texts]
    assert [d.decode() for d in codec.decode(ids).to_pylist()] == texts
    vocabulary = open(tokens.tokenizer_file("byte_bpe_50k.json"), encoding="utf-8").read()
    library = Tokenizer.from_str(vocabulary)
    found = tokens.library_encoder(vocabulary)(pa.array(texts)).to_pylist()
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [library.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_bit_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001).astype("<u4")
    packed = idfiles.pack(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    assert (idfiles.unpack(packed, bits, 1001) == ids).all()
    assert (idfiles.unpack(packed, bits, 55, 301) == ids[301:356]).all()


def test_token_files_and_sequences_hold_every_id(spark, scratch_dir):
    file = tokens.tokenizer_file("byte_bpe_50k.json")
    docs = table(spark, [passage(i, 40 + 90 * (i % 7)) for i in range(40)] + [None])
    path = f"{scratch_dir}/ids"
    idfiles.write_token_ids(docs, path, file, 50_257, end_id=0)
    whole = {r["doc_id"]: (r["start"], bytes(r["ids"])) for r in idfiles.read_token_ids(spark, path).collect()}
    at = 0
    for doc_id in range(10, 51):
        assert whole[doc_id][0] == at
        at += len(whole[doc_id][1]) // 4
    pieces = packing.pack_documents(docs, file).orderBy("sequence_id", "offset").collect()
    assert [p["sequence_id"] * 1024 + p["offset"] for p in pieces] == [sum(q["length"] for q in pieces[:k]) for k in range(len(pieces))]
    for doc_id, (_, ids) in whole.items():
        mine = sorted((p["start"], bytes(p["ids"])) for p in pieces if p["doc_id"] == doc_id)
        assert b"".join(x for _, x in mine) == ids


def test_every_window_of_sequences_holds_the_mixture(spark):
    """One document far longer than a window, and a source too small to send a token in each."""
    texts = [(passage(1, 9000), "books"), *[(passage(i, 40), "web") for i in range(2, 200)], ("one", "tiny")]
    docs = spark.createDataFrame([(i, t, s) for i, (t, s) in enumerate(texts)], "doc_id long, text string, source string")
    pieces = packing.pack_documents(docs, tokens.tokenizer_file("byte_bpe_50k.json"), sequence_tokens=64, round_sequences=8).collect()
    sources = np.array([p["source"] for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])) for _ in range(p["length"])])
    assert len(sources) == sum({p["doc_id"]: p["doc_tokens"] for p in pieces}.values())
    target = np.mean(sources == "books") * 512
    windows = [int(np.sum(sources[i : i + 512] == "books")) for i in range(0, len(sources) - 511, 512)]
    assert len(windows) > 20 and max(abs(w - target) for w in windows) <= 4


def test_secrets_need_the_right_structure():
    part = lambda x: base64.urlsafe_b64encode(x).decode().rstrip("=")
    token = ".".join([part(json.dumps({"alg": "HS256"}).encode()), part(b'{"sub":"nobody"}'), part(b"0" * 32)])
    key = b"\x30\x26\x02\x01\x00\x04\x21" + b"k" * 33
    encoded = base64.b64encode(key).decode()
    text = f"see {token} and {encoded} but not {'A' * 60} password: short1 api_key='abcdefghijkl'"
    found = {(kind, text[a:b]) for kind, a, b in credentials.find_secrets(text)}
    assert found == {("signed_token", token), ("der_key", encoded), ("assign", "api_key='abcdefghijkl")}
    assert credentials.der_elements(key[:-1]) is None


def test_keys_with_escaped_line_breaks_are_masked_whole():
    """The key is made up for the test: its lengths add up, but its bytes are drawn at random."""
    body = np.random.default_rng(16).bytes(600)
    encoded = base64.b64encode(b"\x30\x82\x02\x5f\x02\x01\x00\x04\x82\x02\x58" + body).decode()
    lines = ["-----BEGIN PRIVATE KEY-----", *[encoded[i : i + 64] for i in range(0, len(encoded), 64)], "-----END PRIVATE KEY-----"]
    key = "\n".join(lines)
    in_json = json.dumps({"private_key": key + "\n"})
    forms = [
        key,
        in_json[len('{"private_key": "') : -len('\\n"}')],
        json.dumps(in_json)[len('"{\\"private_key\\": \\"') : -len('\\\\n\\"}"')],
        "\\r\\n".join(lines),
        '\\n" +\n    "'.join(lines),
        "\\n".join(lines).replace("/", "\\/"),
    ]
    for form in forms:
        assert form.startswith(lines[0]) and form.endswith(lines[-1])
        text = f'key = "{form}\\n", next'
        assert credentials.find_secrets(text) == [("der_key", 7, 7 + len(form))]


def test_personal_data_patterns_match_plain_regular_expressions():
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    fits = {
        "email": lambda m: True,
        "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
        "card": lambda m: 16 <= len(personal.digits_of(m)) <= 19 and personal.passes_luhn(personal.digits_of(m)),
        "phone": lambda m: 8 <= len(personal.digits_of(m)) <= 15,
    }
    draw = np.random.default_rng(8)
    for _ in range(3000):
        text = "".join(draw.choice(list("a@.1 +-(25)9"), 50))
        expected = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, text) if fits[k](m[0])]
        assert personal.match_patterns(text) == expected


def test_model_separates_adjacent_card_numbers():
    cards = ["4111111111111111", "5500005555555559", "4012888888881881"]
    texts = [f"pay {c} now, {n} items of 2021" for c in cards for n in range(9)]
    weights = personal.train([place for text in texts for place in personal.labelled_places(text)])
    text = f"use {cards[0]} {cards[1]} today"
    assert [text[a:b] for _, a, b in personal.find_personal_data(text, weights)] == cards[:2]


def test_languages_of_held_out_texts():
    draw = np.random.default_rng(9)
    alphabets = {"aa": "abcde", "bb": "defgh", "cc": "ghijk", "dd": "klmna", "ee": "nopqr", "ff": "rstuv"}
    rows = [(" ".join("".join(draw.choice(list(a), 4)) for _ in range(30)), n) for n, a in alphabets.items() for _ in range(40)]
    model = language.train([t for t, _ in rows[::2]], [n for _, n in rows[::2]])
    found = model.predict([t for t, _ in rows[1::2]])
    assert np.mean([f[0] == n for f, (_, n) in zip(found, rows[1::2])]) > 0.97
    assert [f[0] for f in model.predict([None, "12 !"])] == ["und", "und"]


def test_quality_counts_match_brute_force(spark):
    draw = np.random.default_rng(10)
    texts = ["".join(draw.choice(list("ab #|\n\t"), 300)) for _ in range(40)] + [passage(11), "one two", None]
    for row in quality.measure(table(spark, texts)).collect():
        text = texts[row["doc_id"] - 10] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == expected


def test_quality_limits_follow_each_source(spark):
    plain, signs = passage(12), " ".join(f"{w}#" for w in passage(13).split())
    rows = [(i, plain, "en", "books", 0) for i in range(150)] + [(200 + i, signs, "en", "code", 0) for i in range(150)]
    docs = spark.createDataFrame([*rows, (999, signs, "en", "books", 0)], "doc_id long, text string, lang string, source string, n_chars long")
    assert [r["doc_id"] for r in quality.apply_quality_rules(docs).where("not kept").collect()] == [999]


def test_fingerprints_rank_edits_before_strangers():
    text, other = passage(14, 400), passage(15, 400)
    edited = text[: len(text) * 3 // 4] + other[: len(text) // 4]
    prints = [fingerprints.fingerprint(t) for t in (text, edited, other)]
    same = lambda a, b: np.mean([a[i : i + 4] == b[i : i + 4] for i in range(0, len(a), 4)])
    assert same(prints[0], prints[1]) > same(prints[0], prints[2]) + 0.2
    assert fingerprints.phrase_ends("aababc") == [1, 3, 6]


def test_training_sample_takes_the_smallest_hashes_of_each_language(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"),
        F.concat(F.lit("text "), "id").alias("text"),
        F.when(F.col("id") % 50 == 0, "de").otherwise("en").alias("lang"),
    )
    hashed = docs.withColumn("hash", F.xxhash64("doc_id")).collect()
    english = sorted((r for r in hashed if r["lang"] == "en"), key=lambda r: r["hash"])[:200]
    expected = {r["text"] for r in english} | {r["text"] for r in hashed if r["lang"] == "de"}
    assert {r["text"] for r in language.training_sample(docs, 200).collect()} == expected
