"""The corpus jobs against brute-force versions, on small made-up rows that include nulls,
empty texts, ties, repeated rows and empty tables."""

import hashlib
import math
import os
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paged_ingest.llm import (
    language_id,
    licence_texts,
    licences,
    ngram_model,
    packing,
    simhash,
    substring_dedup,
    toxicity,
    vector_search,
    winnowing,
    word_bpe,
)
from paged_ingest.llm.common import mix, prepare

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, fp string, score string"


def made_up_texts() -> list[str | None]:
    """Invented words with copies, near copies, shared passages, odd characters and blanks."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=45))
    texts += [f"{t} {passage}\n{t[:50]}" for t in texts[:10]]
    texts += [texts[3]] * 4 + [texts[5] + " more"] + ["the " * 60, "the " * 45 + "end"]
    return texts + [None, None, "", " \t\n", "one", "Ünï <|endoftext|> ΣΑΣ  don't\x1cwe'll 中文 é", "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    prepare(spark)
    rows = [(i * 3, t, "aa", None, len(t or ""), "clash", "clash") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return {i * 3: t or "" for i, t in enumerate(made_up_texts())}


@pytest.fixture(scope="module")
def empty(spark):
    prepare(spark)
    return spark.createDataFrame([], SCHEMA)


def counted_fingerprint(text: str) -> int:
    """Bit by bit, without the library's own functions."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_equal_all_pairs(docs, texts):
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    fps = {i: counted_fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in fps}
    for _ in fps:
        for a in fps:
            group[a] = min(group[b] for b in fps if (fps[a] ^ fps[b]).bit_count() <= 4)
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in rows.items()} == {
        i: (f"{fps[i]:016x}", group[i]) for i in fps}


@pytest.mark.parametrize("blocks", [1, 5])
def test_links_join_what_all_pairs_join(spark, blocks):
    prepare(spark)
    rng = random.Random(blocks)
    fps = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(160):    # chains of up to 5 changed bits, so that some neighbours are just too far
        fps.append(rng.choice(fps) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    fps = sorted(set(fps))
    nodes = spark.createDataFrame([(f - (f >> 63 << 64), i) for i, f in enumerate(fps)], "fp bigint, rep bigint")

    def groups(links):
        group = list(range(len(fps)))
        for _ in fps:
            for a, b in links:
                group[a] = group[b] = min(group[a], group[b])
        return group

    found = [(r["a"], r["b"]) for r in simhash.fingerprint_links(nodes, blocks=blocks).collect()]
    near = [(a, b) for a in range(len(fps)) for b in range(a) if (fps[a] ^ fps[b]).bit_count() <= 4]
    assert groups(found) == groups(near)


@pytest.mark.parametrize("blocks", [1, 5])
def test_anchors_meet_for_every_close_pair(blocks):
    rng = np.random.default_rng(1)
    one = rng.integers(0, 2 ** 63, 300, dtype=np.uint64)
    two = one.copy()
    for i in range(300):
        for bit in rng.choice(64, 4, replace=False):
            two[i] ^= np.uint64(1) << np.uint64(bit)
    home, visits = [set() for _ in one], [set() for _ in one]
    for rows, keys, own in simhash.anchor_visits(one, blocks):
        for r, k in zip(rows, keys, strict=True):
            home[r].update([k] if own else [])
    for rows, keys, _ in simhash.anchor_visits(two, blocks):
        for r, k in zip(rows, keys, strict=True):
            visits[r].add(k)
    assert all(h & v for h, v in zip(home, visits, strict=True))


def test_repeated_words_equal_scan_in_order(docs, texts):
    seen, want = set(), {}
    for i, t in sorted(texts.items()):
        words = t.encode().split()
        gone = set()
        for p in range(len(words) - 19):
            window = tuple(words[p:p + 20])
            gone.update(range(p, p + 20) if window in seen else [])
            seen.add(window)
        kept = b" ".join(w for p, w in enumerate(words) if p not in gone)
        want[i] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in substring_dedup.removal_digest(docs).collect()} == want


def test_equal_windows_meet_whatever_surrounds_them():
    rng = np.random.default_rng(4)
    inner = rng.integers(0, 1000, (20_000, 20))
    inner[:, 18:] = inner[:, 16:18]                    # ... x y a b a b, and one copy goes on with b
    inner = np.repeat(inner, 2, axis=0)
    around = rng.integers(0, 1000, (40_000, 2))
    around[::2, 1] = inner[::2, 19]
    words = np.hstack([around[:, :1], inner, around[:, 1:]]).astype(np.uint64) + np.uint64(1)
    keys, low, _ = substring_dedup.representatives(mix(words.ravel()), np.repeat(np.arange(40_000), 22))
    own = keys[np.searchsorted(low, np.arange(40_000) * 22 + 1, side="right") - 1]
    assert (own[::2] == own[1::2]).all()


def test_cut_texts_keep_other_words(docs):
    out = substring_dedup.without_repeats(docs)
    assert out.columns == docs.columns
    cut = {r["doc_id"]: r for r in out.collect()}
    want = {r["doc_id"]: r["n_words"] - r["n_removed"] for r in substring_dedup.removal_digest(docs).collect()}
    assert all(len((r["text"] or "").encode().split()) == want[i] and len(r["text"] or "") == r["n_chars"]
               for i, r in cut.items())


def test_empty_texts_stay(spark, docs, monkeypatch):
    # With a bitmap of a few bits every document may be one that holds repeats.
    monkeypatch.setattr(substring_dedup, "_id_bit", lambda ids: np.zeros(len(ids), np.int64))
    out = substring_dedup.without_repeats(docs)
    assert out.where("text = ''").count() == docs.where("text = ''").count() == 1


@pytest.mark.parametrize("stage", [simhash.keep_one_of_each, substring_dedup.without_repeats])
def test_rows_without_id_stay(docs, stage):
    nameless = docs.where("doc_id < 30").withColumn("doc_id", F.lit(None).cast("bigint")).select(*docs.columns)
    out = stage(docs.union(nameless))
    assert out.columns == docs.columns
    assert sorted(out.where("doc_id is null").collect(), key=str) == sorted(nameless.collect(), key=str)
    assert out.where("doc_id is not null").count() == stage(docs).count()


@pytest.mark.parametrize("rows_per_salt", [9, 250_000])
def test_pieces_fill_sequences_without_gaps(docs, texts, monkeypatch, rows_per_salt):
    monkeypatch.setattr(packing, "ROWS_PER_SALT", rows_per_salt)
    tokenizer = Tokenizer.from_file(packing.default_file())
    ids = {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 0] for i, t in texts.items()}
    rows = packing.pack(docs, capacity=256).collect()
    held = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == held[r["sequence_id"]]
        held[r["sequence_id"]] += r["length"]
        part = np.array(ids[r["doc_id"]][r["start"]:r["start"] + r["length"]], "<u4")
        assert zlib.crc32(part.tobytes()) == r["ids_crc32"] and (r["length"] == 256 or r["piece"] == 0)
    assert max(held.values()) <= 256 and sum(held.values()) == sum(map(len, ids.values()))
    assert len(held) <= math.ceil(sum(held.values()) / 256) + 2


def test_bpe_equals_tokenizer_and_decodes(docs, texts):
    tokenizer = Tokenizer.from_file(word_bpe.default_file())
    tokenizer.no_truncation()
    for r in word_bpe.encode(docs).collect():
        ids = tokenizer.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        text = tokenizer.decode(ids, skip_special_tokens=False)
        assert (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) == (
            len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest())


def test_base_scores_equal_counting(docs, texts):
    trained = docs.where("doc_id % 2 = 0")
    rows = ngram_model.score(docs, *ngram_model.fit(trained)).collect()
    tokens = {i: [*t.encode().lower().split(), None] for i, t in texts.items()}
    counts = Counter(w for i, ws in tokens.items() if i % 2 == 0 for w in ws)
    total = counts.total()
    for r in rows:
        own = tokens[r["doc_id"]]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (r["n_tokens"], r["train_tokens"]) == (len(own), total)
        assert r["n_known"] == sum(w in counts for w in own) and r["base_score"] == pytest.approx(base)
        assert r["score"] <= 1e-9


@pytest.mark.parametrize("several", [False, True])
def test_scores_count_every_bigram(docs, texts, monkeypatch, several):
    if several:
        monkeypatch.setattr(ngram_model, "PART_BYTES", 2000)
        monkeypatch.setattr(ngram_model, "PART_WORDS", 100)
    trained = docs.where("doc_id % 2 = 0")
    rows = ngram_model.score(docs, *ngram_model.fit(trained)).collect()
    tokens = {i: [None, *t.encode().lower().split(), None] for i, t in texts.items()}
    counts = Counter(w for i, ws in tokens.items() if i % 2 == 0 for w in ws[1:])
    pairs = Counter(p for i, ws in tokens.items() if i % 2 == 0 for p in zip(ws, ws[1:], strict=False))
    mass, used = {p: 2 ** (n.bit_length() - 1) - 0.75 for p, n in pairs.items()}, Counter()
    for (before, _), m in mass.items():
        used[before] += m
    near = 0
    for r in rows:
        want = 0
        for before, word in zip(tokens[r["doc_id"]], tokens[r["doc_id"]][1:], strict=False):
            single = (counts[word] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
            n = counts[before]
            want += math.log10(mass.get((before, word), 0) / n + (1 - used[before] / n) * single if n else single)
        near += r["score"] == pytest.approx(want)
    # The filter takes a few unseen bigrams for seen ones.
    assert near >= 0.7 * len(rows)


def test_best_matches_equal_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 100)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 16)
    rng = np.random.default_rng(3)
    vectors = {i: rng.integers(-9, 9, 6).tolist() for i in range(300)} | {i: [3] * 6 for i in range(300, 400)}
    rows = [(i, v) for i, v in vectors.items()] + [(900, None), (None, [1] * 6), (901, []), (902, [1, 2])]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    got = vector_search.best_matches(table, F.col("vec_id") % 20 == 0, 5).collect()
    want = {(i, rank, j, -s) for i in vectors if i % 20 == 0 for rank, (s, j) in enumerate(sorted(
        (-int(np.dot(vectors[i], v)), j) for j, v in vectors.items() if j != i)[:5], 1)}
    assert {tuple(r) for r in got} == want


def test_fingerprints_follow_the_text(docs, texts):
    rows = {r["doc_id"]: r for r in winnowing.edited_likeness(docs).collect()}
    order = sorted(texts, reverse=True)
    prints = {}
    for i, after in zip(order, order[1:] + order[:1], strict=True):
        t, third = texts[i], len(texts[i]) // 3
        edited = t[:len(t) - third] + texts[after][:third]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i]["near_next"] <= 1 and 0 <= rows[i]["near_edited"] <= 1
        assert prints.setdefault(t, rows[i]["fingerprint"]) == rows[i]["fingerprint"]


def test_very_long_words_merge_like_any_other():
    tokenizer = Tokenizer.from_file(word_bpe.default_file())
    with open(word_bpe.default_file(), encoding="utf-8") as f:
        bpe = word_bpe.WordBpe(f.read())
    rng = random.Random(3)
    words = ["".join(rng.choices("etaoinshrdlu", k=n)) for n in (2, 30, 3000, 60_000)]
    tokenizer.no_truncation()
    assert bpe.encode_words(words) == [tokenizer.encode(w, add_special_tokens=False).ids for w in words]


def test_language_and_toxicity_on_held_out_texts(spark):
    prepare(spark)
    rng = random.Random(2)
    parts = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ein", "lich", "ung"]}
    rows = []
    for i in range(400):
        lang = "xx" if i % 2 else "yy"
        words = ["".join(rng.choices(parts[lang], k=3)) for _ in range(30)]
        rows.append((i, " ".join(words + ["grumbleword"] * (i % 5 == 0)), lang, int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")
    models = language_id.fit(table.where("doc_id < 300"))
    odd = spark.createDataFrame([(900, None, None, None), (901, "12 !", None, None)], table.schema)
    told = language_id.identify(table.where("doc_id >= 300").union(odd), models).collect()
    assert all(r["lang_pred"] == (r["lang"] or "und") and r["rejected"] == (r["lang"] is None) for r in told)
    scored = toxicity.score(table.where("doc_id >= 300"), toxicity.fit(table.where("doc_id < 300"))).collect()
    assert all(r["predicted"] == r["toxic"] for r in scored)


def test_samples_are_not_ruled_by_copies(spark, monkeypatch):
    prepare(spark)
    copies = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(
        F.lit("text "), F.col("id") % 10).alias("text"), F.concat(F.lit("l"), F.col("id") % 5).alias("lang"), F.lit(1).alias("toxic"))
    monkeypatch.setattr(toxicity, "SAMPLE_TEXTS", 450)
    monkeypatch.setattr(language_id, "SAMPLE_TEXTS", 20)
    assert 350 < toxicity._sample(copies).count() < 550
    assert language_id._sample(copies.select("lang", "text")).count() == 10


def test_licences_match_in_any_dress(spark):
    prepare(spark)
    mit = licences.LICENCES[0][1]
    rows = [(1, "Copyright (c) 2020 Someone\n" + mit.upper().replace(",", " ;")), (2, "Text.\nreleased under the MIT licence"),
            (3, None), (4, ""), (5, mit + " and more")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r["doc_id"]: (r["licence"], r["notices"]) for r in
           licences.scan(table, licences.known_licences(spark)).collect()}
    assert got == {1: ("MIT", []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, []), 5: (None, [])}


def test_licences_match_as_published(spark):
    prepare(spark)
    titles = {"MIT": "MIT License", "ISC": "ISC License", "BSD-2-Clause": "BSD 2-Clause License",
              "BSD-3-Clause": "BSD 3-Clause License"}
    rows = []
    for licence, text in licence_texts.texts():
        rows.append((licence, text))
        if licence in ("Apache-2.0", "MPL-2.0", "CC0-1.0", *titles) and text.strip().startswith(
                ("Apache", "Mozilla", "Creative", "Permission", "Redistribution")):
            head = f"{titles[licence]}\n\nCopyright (c) 2020, Someone\nAll rights reserved.\n\n" if licence in titles else ""
            paragraphs = re.split(r"\n\s*\n", text)
            rows += [(licence, head + "\n\n".join(textwrap.fill(p, width) for p in paragraphs)) for width in range(50, 101, 5)]
    table = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id bigint, text string")
    got = {r["doc_id"]: r["licence"] for r in licences.scan(table, licences.known_licences(spark)).collect()}
    assert [(i, rows[i][0], got[i]) for i in got if got[i] != rows[i][0]] == []


def test_notices_are_known_in_usual_wordings(spark):
    prepare(spark)
    want = {
        "This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details": ["MIT"],
        "# SPDX-License-Identifier: MPL-2.0": ["MPL-2.0"],
        "The source code is released under the terms of the GNU GPL v3 or later.": ["GPL-3.0-or-later"],
        "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General "
        "Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your "
        "option) any later version.\n#\n# More.": ["GPL-3.0-or-later"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "MIT": [], "The licence is under review": []}
    table = spark.createDataFrame([(i, f"Text.\n\n{t}\n\nText.") for i, t in enumerate(want)], "doc_id bigint, text string")
    got = {r["doc_id"]: r["notices"] for r in licences.scan(table, licences.known_licences(spark)).collect()}
    assert [got[i] for i in range(len(want))] == list(want.values())


def test_empty_tables_give_empty_results(spark, empty):
    vectors = spark.createDataFrame([], "vec_id bigint, vector array<bigint>")
    labelled = empty.withColumn("toxic", F.lit(1))
    for result in (simhash.near_duplicates(empty), substring_dedup.removal_digest(empty), packing.pack(empty),
                   word_bpe.encode(empty), ngram_model.score(empty, *ngram_model.fit(empty)),
                   vector_search.best_matches(vectors, F.lit(True)), winnowing.edited_likeness(empty),
                   language_id.identify(empty, language_id.fit(empty)),
                   toxicity.score(empty, toxicity.fit(labelled)),
                   licences.scan(empty, licences.known_licences(spark))):
        assert result.count() == 0


def test_tokenizers_are_named_by_the_environment():
    assert os.path.dirname(packing.default_file()) == os.environ["TOKENIZER_DIR"]
