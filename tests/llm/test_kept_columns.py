"""Filtering steps return their input's own columns, whatever these are called."""

import random

import pytest

from paged_ingest.llm import language_id, licences, simhash, substring_dedup, toxicity
from paged_ingest.llm.common import prepare

EXTRA = ["score", "predicted", "lang_pred", "rejected", "spans", "fp", "_told"]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts in two made-up languages."""
    prepare(spark)
    rng = random.Random(2)
    rows = []
    for i in range(60):
        letters = "abcdeo" if i % 2 else "stuvwy"
        words = ["".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(50)]
        rows.append((i, " ".join(words), "aa" if i % 2 else "bb", *[f"{c} {i}" for c in EXTRA]))
    return spark.createDataFrame(rows, ["doc_id", "text", "lang", *EXTRA])


@pytest.mark.parametrize("step", ["language", "toxicity", "near_duplicates", "repeated_passages"])
def test_other_columns_stay(spark, docs, step):
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id bigint, toxic int")
    out = {"language": lambda: language_id.in_known_language(docs),
           "toxicity": lambda: toxicity.without_toxic(docs, labels),
           "near_duplicates": lambda: simhash.keep_one_of_each(docs),
           "repeated_passages": lambda: substring_dedup.without_repeats(docs)}[step]()
    assert out.columns == docs.columns
    want = {r["doc_id"]: r for r in docs.collect()}
    rows = out.collect()
    assert len(rows) >= 25 and all(r == want[r["doc_id"]] for r in rows)


def test_both_spellings_of_fulfil_agree(spark):
    text = spark.createDataFrame([("to fulfil it",), ("To fulfill it.",), ("fulfilled",)], "t string")
    assert [r[0] for r in text.select(licences.canonical(text["t"])).collect()] == ["to fulfil it"] * 2 + ["fulfiled"]
