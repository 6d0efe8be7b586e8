"""Token alignment against comparing all token pairs of each text, on small made-up texts."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from paged_ingest.llm import token_alignment
from paged_ingest.llm.byte_tokens import byte_alphabet
from paged_ingest.llm.common import prepare

SCHEMA = "doc_id bigint, text string, batch string, pair string, times string"


def made_up_texts() -> list[str | None]:
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghiou", k=rng.randint(1, 9))) for _ in range(100)] + ["été", "中文", "don't"]
    texts = [rng.choice([" ", " ", "\n", ", "]).join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(40)]
    return texts + [None, "", " ", "  x  y ", "\n", "a▁b", "<|endoftext|> <s> hi", "é\x00", "x" * 2000,
                    "same " * 5, "same " * 5, " ".join(rng.choices(words, k=2500))]


def all_pairs(texts: list[str | None]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte_of, rows, count = byte_alphabet(), [], Counter()
    for text in texts:
        a = one.encode(" " + text, add_special_tokens=False).ids if text else []
        b = two.encode(text) if text else []
        parts = [[bytes(byte_of[c] for c in one.id_to_token(i)) for i in a],
                 [bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i)
                  else two.id_to_piece(i).replace("▁", " ").encode() for i in b]]
        if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
            a, b, parts = [], [], [[], []]
        ends = [np.cumsum([0, *map(len, p)]) for p in parts]
        hit = (ends[0][:-1, None] < ends[1][None, 1:]) & (ends[1][None, :-1] < ends[0][1:, None])
        links = [(a[i], b[j]) for i, j in zip(*np.nonzero(hit), strict=True)]
        groups, low = [], 0
        for cut in sorted(set(ends[0][1:].tolist()) & set(ends[1][1:].tolist())):
            sides = [",".join(str(ids[k]) for k in range(len(ids)) if low < e[k + 1] <= cut)
                     for ids, e in zip((a, b), ends, strict=True)]
            groups.append("|".join(sides))
            low = cut
        count.update(links)
        written = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        rows.append((len(a), len(b), len(groups), links, written))
    best = {}
    for (_, b), n in count.items():
        best[b] = max(best.get(b, 0), n)
    return [(n_a, n_b, n, len(links), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links), digest)
            for n_a, n_b, n, links, digest in rows]


def test_alignment_equals_all_pairs(spark):
    prepare(spark)
    texts = made_up_texts()
    rows = [(i, t, "clash", "clash", "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {r["doc_id"]: tuple(r)[1:] for r in token_alignment.align_tokens(docs).collect()}
    assert got == dict(enumerate(all_pairs(texts)))


@pytest.mark.parametrize("stretch", [1, 3, 50, 1000])
def test_stretches_change_nothing(stretch):
    rng = np.random.default_rng(0)
    bounds, ends_a, ends_b, base = [0], [], [], 0
    for size in (0, 1, 40, 300, 0, 7):
        stop = base + size
        a, b = (np.append(np.flatnonzero(rng.random(max(size - 1, 0)) < 0.5) + base + 1, [stop] * (size > 0))
                for _ in range(2))
        ends_a, ends_b, base = [*ends_a, *a], [*ends_b, *b], stop
        bounds.append(len(ends_a))
    ends_a, ends_b = np.array(ends_a, np.int64), np.array(ends_b, np.int64)
    merged = token_alignment.merge_in_lockstep(ends_a, ends_b, np.array(bounds), stretch)
    from_a, from_b = np.append(0, ends_a)[:-1], np.append(0, ends_b)[:-1]
    hit = (from_a[:, None] < ends_b[None]) & (from_b[None] < ends_a[:, None])
    assert set(zip(merged.a.tolist(), merged.b.tolist(), strict=True)) == set(zip(*np.nonzero(hit), strict=True))
    assert len(merged.a) == hit.sum()
    assert sorted(ends_a[merged.ends_a]) == sorted(set(ends_a) & set(ends_b))


def test_empty_table(spark):
    prepare(spark)
    assert token_alignment.align_tokens(spark.createDataFrame([], SCHEMA)).collect() == []
