"""The overlap join against comparing all pairs, on small made-up texts."""

import random

import pytest

from paged_ingest.llm import jaccard_join
from paged_ingest.llm.common import prepare

SCHEMA = "doc_id bigint, text string, region string, node string, parts string"


def made_up_texts() -> list[str | None]:
    """Groups of edited copies, texts that share half their words, ties, blanks and nulls."""
    rng = random.Random(1)
    words = [f"w{i}" for i in range(4000)]
    texts = []
    for copies in (2, 5, 40, 2, 5, 40, 5, 5):
        base = rng.choices(words, k=rng.choice([9, 12, 30, 60, 200, 400]))
        for _ in range(copies):
            edited = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 3, 6])):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            texts.append(" ".join(edited[:len(edited) - rng.randrange(4)]))
    common = rng.choices(words, k=150)
    texts += [" ".join(common + rng.choices(words, k=rng.choice([10, 14, 16, 20]))) for _ in range(40)]
    return texts + [None, "", " \n", "One", "one", "one two", "ONE\ttwo", "a b c", "a b c", "a a a a a", "É é", "é é"]


def components(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        runs = {tuple(words[k:k + 3]) for k in range(len(words) - 2)}
        sets[i] = runs or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in (b for b in sorted(sets) if b < a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.fixture(scope="module")
def want():
    return components(dict(enumerate(made_up_texts())))


# The smaller limits divide regions around pivots, and then into blocks.
@pytest.mark.parametrize("limit", [jaccard_join.REGION_WEIGHT, 6000, 1500])
def test_components_equal_all_pairs(spark, want, limit):
    prepare(spark)
    rows = [(i, t, "clash", "clash", "clash") for i, t in enumerate(made_up_texts())]
    docs = spark.createDataFrame(rows + rows[:3] + [(None, "no id", None, None, None)], SCHEMA).repartition(3)
    got = jaccard_join.overlapping(docs, limit).collect()
    assert len(got) == len(rows) + 3
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == want


def test_empty_table(spark):
    prepare(spark)
    assert jaccard_join.overlapping(spark.createDataFrame([], SCHEMA)).collect() == []


def test_texts_without_partners_are_left_out_before_the_shuffle(spark):
    prepare(spark)
    docs = spark.range(500).selectExpr("id AS doc_id", "'made-up text' AS text")
    kept = {r["node"] for r in jaccard_join._likely(docs, spark.range(0, 500, 50).toDF("node")).collect()}
    assert set(range(0, 500, 50)) <= kept and len(kept) < 50
