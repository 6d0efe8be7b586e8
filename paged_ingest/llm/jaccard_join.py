"""Documents whose sets of word triples overlap by nine tenths or more, found exactly.

One minus the Jaccard similarity of two sets is a metric, so documents can be joined around pivots:
each belongs to the region of its nearest pivot, and by the triangle inequality a partner of it has
that pivot at most 2 * RADIUS further away than its own nearest one. Documents are copied to all
regions in this window, and regions join on their own, or are divided again while they are too large.

Unrelated texts share next to nothing, so from most pivots everything is equally far and every window
holds everything. Pivots are therefore only taken inside neighbourhoods that provably hold all
partners of their members. Two sets that are close differ in few elements; if the elements are dealt to
parts, all but a few parts of the two are equal. Each document names its rarest parts, one more than
can differ, and documents that name an equal part are neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paged_ingest.llm.bitmap import build_bitmap, test_bits
from paged_ingest.llm.common import mix, read_table, release_memory, split_words, stored, text_slices, word_hashes
from paged_ingest.llm.components import connected_components

WORDS = 3
# Linked: PERCENT * union <= 100 * intersection.
PERCENT = 90
RADIUS = 1 - PERCENT / 100 + 1e-9
# What one task compares: elements, and documents counted as DOCUMENT_WEIGHT elements each.
REGION_WEIGHT, DOCUMENT_WEIGHT = 600_000, 200
MOST_PIVOTS = 32
FEWEST_PARTS = 64
ID_BITS = 27


def shingle_sets(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed shingles of every text, in ascending order within each text, and where each
    text's start, plus the end. A text with fewer words is one shingle; one without words has none."""
    found, rows = split_words(pc.ascii_lower(texts))
    hashes = word_hashes(found)
    bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    size = np.diff(bounds)
    at = np.flatnonzero(rows[:len(rows) - words + 1] == rows[words - 1:]) if len(rows) >= words else np.empty(0, int)
    shingle, owner = hashes[at], rows[at]
    for step in range(1, words):
        shingle = mix(shingle) + hashes[at + step]
    few = np.flatnonzero((size > 0) & (size < words))
    alone = hashes[bounds[few]]
    for step in range(1, words - 1):
        alone = np.where(size[few] > step, mix(alone) + hashes[np.minimum(bounds[few] + step, len(hashes) - 1)], alone)
    shingle, owner = np.concatenate([mix(shingle), ~alone]), np.concatenate([owner, few])
    order = np.lexsort((shingle, owner))
    shingle, owner = shingle[order], owner[order]
    fresh = np.ones(len(shingle), bool)
    fresh[1:] = (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])
    return shingle[fresh], np.searchsorted(owner[fresh], np.arange(len(texts) + 1))


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts) if len(starts) else np.empty(0, np.uint64)


def most_differing(size: np.ndarray) -> np.ndarray:
    """How many elements a set of this size and a linked set can differ in."""
    return size * (100 - PERCENT) // PERCENT


def set_parts(sets: np.ndarray, bounds: np.ndarray, level: np.ndarray) -> pa.Array:
    """Hashes of the non-empty parts of every set. ``level``: the power of two that its number of
    parts follows from; sets without a level (-1) get none."""
    size = np.diff(bounds)
    owner = np.repeat(np.arange(len(size)), size)
    used = level[owner] >= 0
    owner, sets = owner[used], sets[used]
    parts = np.maximum(np.left_shift(1, np.maximum(level, 0)) // 3, FEWEST_PARTS).astype(np.uint64)[owner]
    part = (sets >> np.uint64(32)) * parts >> np.uint64(32)
    first = np.ones(len(sets), bool)
    first[1:] = (owner[1:] != owner[:-1]) | (part[1:] != part[:-1])
    starts = np.flatnonzero(first)
    names = mix(_sums(mix(sets), starts) + mix(part[starts] * np.uint64(64) + level[owner[starts]].astype(np.uint64)))
    return pa.ListArray.from_arrays(
        np.searchsorted(owner[starts], np.arange(len(size) + 1)).astype(np.int32), names.view(np.int64))


MARKED = ("doc_id bigint, n_shingles bigint, one bigint, two bigint, parts array<bigint>, upper array<bigint>")


def _marked(docs: DataFrame) -> DataFrame:
    """Per document the size and a 128-bit mark of its set, and the set's parts: by the level of its own size,
    and by the next one if a linked set can be that large."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch["text"]):
                sets, bounds = shingle_sets(texts)
                size = np.diff(bounds)
                sums = np.zeros((2, len(size)), np.uint64)
                for row, salt in zip(sums, (0x5851F42D4C957F2D, 0x14057B7EF767814F), strict=True):
                    row[size > 0] = _sums(mix(sets ^ np.uint64(salt)), bounds[:-1][size > 0])
                level = np.where(most_differing(size) > 0, np.frexp(size)[1] - 1, -1)
                above = np.frexp(size * 100 // PERCENT)[1] - 1
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(first, len(size)), "n_shingles": size,
                    "one": sums[0].view(np.int64), "two": sums[1].view(np.int64),
                    "parts": set_parts(sets, bounds, level),
                    "upper": set_parts(sets, bounds, np.where((level >= 0) & (above > level), above, -1))})
        release_memory()

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(work, MARKED)


def neighbourhoods(marked: DataFrame) -> DataFrame:
    """``one`` (half of a set's mark) and ``region`` of every set that may have a partner; linked sets share their
    region. Copies of a set count as one set.

    Every part is dealt once, with ``owed``: how many parts its set has beyond those it names, and by which level."""
    spare = F.floor(F.col("n_shingles") * (100 - PERCENT) / PERCENT) + 1
    sides = [marked.select("one", ((F.size(c) - spare) * 2 + upper).cast("int").alias("owed"), F.explode(c).alias("part"))
             for upper, c in enumerate(("parts", "upper"))]
    # Both uses below need the same columns and filters, so they read the same shuffle.
    named = sides[0].union(sides[1]).where("owed is not null").repartition("part")
    shared = (named.groupBy("part").agg(F.count("owed").alias("n"), F.min("one").alias("low"), F.max("one").alias("high"))
              .where("low < high").select("part", "n"))
    # Parts that no other set has are the rarest: they come first, and need no joining.
    ranked = (named.join(shared, "part").groupBy("one", "owed")
              .agg(F.array_sort(F.collect_set(F.struct("n", "part"))).alias("list")))
    left = (F.size("list") - F.floor(F.col("owed") / 2)).cast("int")
    chosen = stored(ranked.where(left > 0).select(
        "one", F.explode(F.slice("list", F.lit(1), left)["part"]).alias("part")), "named_parts")
    first = chosen.groupBy("part").agg(F.min("one").alias("b"), F.max("one").alias("c")).where("b < c")
    links = chosen.join(first, "part").select(F.col("one").alias("a"), "b")
    return connected_components(links).select(F.col("node").alias("one"), F.col("component").alias("region"))


class Region:
    """The sets of one region, compared one against all."""

    def __init__(self, sets: list[bytes]):
        parts = [np.frombuffer(s, np.uint64) for s in sets]
        self.size = np.array([len(p) for p in parts])
        self.starts = np.cumsum(self.size) - self.size
        self.known, self.at = np.unique(np.concatenate(parts), return_inverse=True)

    def compare(self, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distance of every set to ``other``, and whether it is linked."""
        marks = np.zeros(len(self.known), np.int64)
        place = np.searchsorted(self.known, other)
        place[place == len(self.known)] = 0
        marks[place[self.known[place] == other]] = 1
        both = np.add.reduceat(marks[self.at], self.starts)
        union = self.size + len(other) - both
        return 1 - both / union, 100 * both >= PERCENT * union

    def own(self, i: int) -> np.ndarray:
        return self.known[self.at[self.starts[i]:self.starts[i] + self.size[i]]]


def link_sets(sets: list[bytes]) -> np.ndarray:
    """For every set the first one of its component.

    Sets that no earlier pivot is linked to become pivots. A linked set is compared itself only if a set of
    another component is near enough to its pivot to be a partner of it.
    """
    region, many = Region(sets), len(sets)
    label, pivot, away = np.arange(many), np.full(many, -1), np.zeros(many)
    seen: dict[int, np.ndarray] = {}

    def unite(linked: np.ndarray) -> None:
        together = np.unique(label[linked])
        label[np.isin(label, together)] = together[0]

    for i in range(many):
        if pivot[i] < 0:
            seen[i], linked = region.compare(region.own(i))
            unite(linked)
            fresh = linked & (pivot < 0)
            pivot[fresh], away[fresh] = i, seen[i][fresh]
    for i, distance in seen.items():
        for member in np.flatnonzero((pivot == i) & (away > 0)):
            apart = label != label[i]
            if apart.any() and distance[apart].min() <= away[member] + RADIUS:
                unite(region.compare(region.own(member))[1])
    return label


def _join_bucket(table: pa.Table) -> pa.Table:
    """Links (a, b) of all regions in a bucket."""
    table = table.sort_by([("region", "ascending"), ("node", "ascending")])
    regions, nodes = table["region"].to_numpy(), table["node"].to_numpy()
    cuts = np.flatnonzero(np.append(True, regions[1:] != regions[:-1]))
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for start, stop in zip(cuts, np.append(cuts[1:], len(regions)), strict=True):
        if stop - start > 1:
            label = link_sets(table["shingles"].slice(start, stop - start).to_pylist())
            moved = np.flatnonzero(label != np.arange(len(label)))
            a.append(nodes[start + moved])
            b.append(nodes[start + label[moved]])
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})


def _distances(members: pa.Table, pivots: pa.Table) -> pa.Table:
    """Distance of every member to every pivot of its region, and whether they are linked."""
    out = {"region": [], "node": [], "pivot": [], "away": [], "linked": []}
    if len(members) and len(pivots):
        region, nodes = Region(members["shingles"].to_pylist()), members["node"].to_numpy()
        for pivot, shingles in zip(pivots["pivot"].to_pylist(), pivots["pivot_shingles"].to_pylist(), strict=True):
            away, linked = region.compare(np.frombuffer(shingles, np.uint64))
            out["region"].append(members["region"].to_numpy())
            out["node"].append(nodes)
            out["pivot"].append(np.full(len(nodes), pivot))
            out["away"].append(away)
            out["linked"].append(linked)
    kinds = {"region": pa.int64(), "node": pa.int64(), "pivot": pa.int64(), "away": pa.float64(), "linked": pa.bool_()}
    return pa.table({k: pa.array(np.concatenate(v) if v else [], kinds[k]) for k, v in out.items()})


def _weighed(members: DataFrame) -> DataFrame:
    """Members (``region``, ``node``, ``n_shingles``) with their own ``load``, and the ``weight``, number of members
    (``many``) and smallest node (``low``) of their region."""
    members = members.withColumn("load", F.col("n_shingles") + DOCUMENT_WEIGHT)
    return members.join(members.groupBy("region").agg(
        F.sum("load").alias("weight"), F.count(F.lit(1)).alias("many"), F.min("node").alias("low")), "region")


def _divide(large: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """Divide regions over ``limit``: returns links to pivots, and the members of the new regions.

    ``large``: members as in :func:`join_regions`.
    """
    chunks = F.ceil(F.col("weight") / limit)
    spread = F.pmod(F.xxhash64("node"), F.lit(1_000_003))
    # Pivots are drawn by a hash; the smallest node is always one.
    wanted = F.least(F.lit(MOST_PIVOTS), 2 * chunks)
    pivots = large.where((spread * F.col("many") < 1_000_003 * wanted) | (F.col("node") == F.col("low"))).select(
        F.col("region").alias("of_region"), F.explode(F.sequence(F.lit(0), (chunks - 1).cast("int"))).alias("of_chunk"),
        F.col("node").alias("pivot"), F.col("shingles").alias("pivot_shingles"))
    pivots = stored(pivots, "pivots")
    members = large.withColumn("chunk", F.pmod(F.xxhash64("node", F.lit(7)), chunks).cast("int"))
    away = stored(members.select("region", "chunk", "node", "shingles").groupBy("region", "chunk")
                  .cogroup(pivots.groupBy("of_region", "of_chunk"))
                  .applyInArrow(_distances, "region bigint, node bigint, pivot bigint, away double, linked boolean"),
                  "pivot_distances")
    links = away.where("linked and node <> pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b"))
    label = stored(connected_components(links), "labels")
    named = (away.join(label.select("node", F.col("component").alias("own")), "node", "left")
             .join(label.select(F.col("node").alias("pivot"), F.col("component").alias("its")), "pivot", "left")
             .select("region", "node", "pivot", "away", F.coalesce("own", "node").alias("own"),
                     F.coalesce("its", "pivot").alias("its")))
    # Settled: connected to a pivot that no set of another component comes near enough to.
    nearest = named.where("own <> its").groupBy("region", "pivot").agg(F.min("away").alias("gap"))
    settled = (named.where("own = its").join(nearest, ["region", "pivot"], "left")
               .where(F.col("gap").isNull() | (F.col("away") + RADIUS < F.col("gap"))).select("region", "node").distinct())
    homes = away.groupBy("region", "node").agg(F.min("away").alias("home"))
    visits = (away.join(homes, ["region", "node"]).where(F.col("away") <= F.col("home") + 2 * RADIUS)
              .join(settled, ["region", "node"], "left_anti").select("region", "node", "pivot"))
    visits = _weighed(stored(visits.select("region", "node", F.xxhash64("region", "pivot").alias("next")).join(
        large.select("region", "node", "n_shingles", F.col("weight").alias("before")), ["region", "node"])
        .select(F.col("region").alias("home"), F.col("next").alias("region"), "node", "n_shingles", "before"), "visits"))
    return links, stored(visits.join(large.select(F.col("region").alias("home"), "node", "shingles"), ["home", "node"])
                         .drop("home"), "regions")


def _in_blocks(stuck: DataFrame, limit: int) -> DataFrame:
    """Regions that pivots don't divide, as all pairs of bounded blocks of them."""
    blocks = F.ceil(F.col("weight") / limit).cast("int")
    own = F.pmod(F.xxhash64("node", F.lit(11)), blocks).cast("int")
    return (stuck.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .select(F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other")).alias("region"),
                    "node", "shingles"))


def join_regions(members: DataFrame, limit: int = REGION_WEIGHT) -> DataFrame:
    """Links (a, b) whose components are those of all linked pairs within a region.
    ``members``: what :func:`_weighed` gives, ``shingles`` (the set's sorted hashes), and ``before``, the weight of
    the region that theirs was divided from."""
    def join(rows: DataFrame, buckets: int) -> DataFrame:
        return (rows.select("region", "node", "shingles", F.pmod(F.xxhash64("region"), F.lit(buckets)).alias("bucket"))
                .groupBy("bucket").applyInArrow(lambda t: _join_bucket(t), "a bigint, b bigint"))

    found = []
    while True:
        fits = F.col("weight") <= limit
        total = members.agg(F.sum(F.when(fits, F.col("load"))), F.max("weight")).first()
        found.append(stored(join(members.where(fits), int((total[0] or 0) // limit) + 1), "links"))
        if (total[1] or 0) <= limit:
            return reduce(DataFrame.union, found)
        large = members.where(~fits)
        stuck = F.coalesce(F.col("weight") > 0.7 * F.col("before"), F.lit(False))
        # Every member is in as many pairs of blocks as its region has blocks.
        held = large.where(stuck).agg(F.sum(F.col("load") * F.col("weight") / limit ** 2)).first()[0]
        if held:
            found.append(stored(join(_in_blocks(large.where(stuck), limit), int(2 * held) + 1), "links"))
        links, members = _divide(large.where(~stuck), limit)
        found.append(links)


def _likely(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts of the ``node``s of ``wanted`` and of few others, told by a bit for each hashed id, so that the
    texts of sets without partners aren't shuffled."""
    bits = docs.sparkSession.sparkContext.broadcast(build_bitmap(
        wanted.select(F.pmod(F.xxhash64("node"), F.lit(1 << ID_BITS))), ID_BITS))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(test_bits(bits.value, batch["place"].to_numpy()))).select(["node", "text"])
        release_memory()

    node = F.col("doc_id").cast("bigint")
    return docs.select(node.alias("node"), F.col("text").cast("string").alias("text"),
                       F.pmod(F.xxhash64(node), F.lit(1 << ID_BITS)).alias("place")).mapInArrow(work, "node bigint, text string")


def _sets(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``members`` with the hashed sets of their texts, ``shingles``."""
    columns = members.columns

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch["text"]):
                sets, bounds = shingle_sets(texts)
                data = sets.tobytes()
                kept = {c: batch[c].slice(first, len(texts)) for c in columns}
                yield pa.RecordBatch.from_pydict(kept | {
                    "shingles": pa.array([data[8 * a:8 * b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)],
                                         pa.binary())})
        release_memory()

    return _likely(docs, members).join(members, "node").select(*columns, "text").mapInArrow(
        work, T.StructType([*members.schema.fields, T.StructField("shingles", T.BinaryType())]))


def overlapping(docs: DataFrame, limit: int = REGION_WEIGHT) -> DataFrame:
    """Per document ``n_shingles``, the size of its set of word triples, and ``component_id``, the smallest id
    it reaches over pairs whose sets overlap by PERCENT.

    A text of one or two words is a set of one; null and blank texts have empty sets and stay alone. Rows
    with a null id are left out. A repeated row gives a repeated result; rows that share an id but not
    their text are linked. Other columns are ignored; an empty table gives an empty result.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    marked = stored(_marked(docs), "marked_sets")
    same = stored(marked.where("n_shingles > 0").groupBy("one", "two").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles")), "distinct_sets")
    near = stored(same.join(neighbourhoods(marked), "one").select("region", "node", "n_shingles"), "neighbourhoods")
    members = stored(_weighed(near).withColumn("before", F.lit(None).cast("bigint")), "regions")
    links = join_regions(stored(_sets(docs, members), "member_sets"), limit)
    joined = connected_components(links)
    named = same.join(joined, "node", "left").select("one", "two", F.coalesce("component", "node").alias("component_id"))
    return marked.select("doc_id", "n_shingles", "one", "two").join(named, ["one", "two"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Components of strongly overlapping documents of a folder."""
    return overlapping(read_table(spark, folder, "documents"))
