"""Phrase mining against counting every phrase in dictionaries, on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from paged_ingest.llm import phrases
from paged_ingest.llm.common import prepare

SCHEMA = "lang string, text string, word string, n string, rank string"


def made_up_rows() -> list[tuple]:
    """Texts of a few words with set phrases, odd separators, a null language, nulls and copies."""
    rng = random.Random(3)
    words = ["aa", "Bb", "cc", "dd", "é", "ee", "f\x1cf", "gg"]
    rows = []
    for i in range(200):
        parts = [rng.choice([*words, "set phrase here", "New York"]) for _ in range(rng.randint(0, 30))]
        joint = rng.choice([" ", "\t", ", ", "\n", " . "])
        rows.append((rng.choice(["en", "fr", None, ""]), joint.join(parts), "clash", "clash", "clash"))
    return rows + rows[:5] + [("en", None, None, None, None), (None, None, None, None, None), ("en", "", "", "", "")]


def counted(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for lang, text, *_ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or ("und" if lang is None else "")] += len(words)
            for size in range(1, 5):
                counts["und" if lang is None else lang].update(
                    tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        found = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + size] for p, a in found.items() for size in range(2, len(p))
                  for i in range(len(p) - size + 1) if 100 * a >= 80 * found[p[i:i + size]]}
        rated = []
        for p, a in found.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                rated.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(rated)[:top])]
    return sorted(out)


def test_phrases_equal_dictionary_counts(spark):
    prepare(spark)
    docs = spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3)
    for top in (2000, 7):
        got = sorted(tuple(r) for r in phrases.collocations(docs, least=4, top=top).collect())
        assert got == counted(made_up_rows(), 4, top)


def test_scores_of_counts_beyond_64_bits(spark):
    many = 9 * 10 ** 15
    found = phrases._scored(spark.createDataFrame([([1, 2], many)], "ids array<bigint>, a bigint"),
                            spark.createDataFrame([(1, many + 1), (2, many + 5)], "id bigint, n bigint")).first()
    assert found["score"] == 2_000_000 * many // (2 * many + 6)


def test_trie_counts_whatever_bursts_and_leaves():
    rng = np.random.default_rng(2)
    rows = rng.integers(0, 2 ** 64, (40, 4), np.uint64)[rng.zipf(1.5, 5000) % 40]
    rows[:, 2:] *= rng.integers(0, 2, (5000, 1), np.uint64)
    trie, got = phrases.PhraseTrie(held=60, burst=8), Counter()
    runs = [r for part in np.split(rows, 50) for r in trie.add(part)] + list(trie.drain())
    for ids, times in runs:
        for phrase, n in zip(map(tuple, ids.tolist()), times.tolist(), strict=True):
            got[phrase] += n
    assert got == Counter(map(tuple, rows.tolist())) and len(runs) > 2


def test_empty_table(spark):
    prepare(spark)
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
