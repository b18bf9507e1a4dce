"""Near-duplicate documents by one-permutation MinHash.

A document's set holds its distinct runs of five words.  One hash function
deals the set over ``BINS`` bins and each bin keeps its least hash; an empty
bin borrows from the first filled one in an order of its own, the same for all
documents (optimal densification).  Bands of bins put similar documents into
common buckets.  A bucket yields a star, from one centre to each other member,
so its links grow with its size and not with the square of it.  Every star
link is confirmed on the full sets.

The centre of a bucket is the member that meets most other documents over all
bands, since variants of one text are mostly closer to that text than to each
other.  Two members of a star can be similar although the centre is not similar
to both.  Such members are compared on their full sets inside tasks, in blocks
of bounded size, and a block returns only the links that join its groups.  The
Jaccard distance obeys the triangle inequality, so members far from the centre
need no comparison with its close ones.  No pair that shares a bucket goes
unjudged.  The blocks' work grows with the square of the members that a centre
does not reach, but not with the number of near copies that it does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.llm import words
from custlens.llm.components import components

WIDTH = 5
BANDS = 25
BAND_BINS = 5
BINS = BANDS * BAND_BINS
#: Documents are linked when the shared part of both sets is at least this per cent of their union, unless the caller names another.
LEAST_PERCENT = 85
#: Shingles in one block of a star's members, about.
BLOCK_SHINGLES = 500_000

_BIN_EDGES = np.array([2**64 * k // BINS for k in range(BINS)] + [2**64 - 1], dtype=np.uint64)
_BORROW = np.array([np.random.default_rng(k).permutation(BINS) for k in range(BINS)])


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order; ASCII case doesn't count."""
    for start, stop in words.slices(texts):
        data, offsets = words.text_bytes(texts[start:stop])
        data = words.LOWER[data]
        begins, ends, first = words.word_spans(data, offsets, words.NOT_WHITE)
        hashes = words.word_hashes(data, begins, ends)
        runs = words.window_hashes(hashes, WIDTH)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= WIDTH:
                yield np.unique(runs[a : b - WIDTH + 1])
            else:
                yield words.window_hashes(hashes[a:b], b - a) if b > a else hashes[:0]


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket key per band of the densified bins."""
    at = np.searchsorted(shingles, _BIN_EDGES)
    filled = at[:-1] < at[1:]
    if not filled.all():
        lender = _BORROW[np.arange(BINS), filled[_BORROW].argmax(axis=1)]
        at = np.where(filled, at[:-1], at[lender])
    values = words.mix(shingles[at[:BINS]]).reshape(BANDS, BAND_BINS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_BINS):
        keys = words.mix(keys * np.uint64(31) + values[:, k])
    return keys.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for s in shingle_sets(batch.column(1)):
            if len(s):
                sums = int(s.sum()), int(words.mix(s + np.uint64(1)).sum())
                rows.append((len(s), b"%016x%016x" % sums, band_keys(s)))
            else:
                rows.append((0, None, None))
        n, same, bands = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(same, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "same", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s.tobytes() for s in shingle_sets(batch.column(1))], pa.binary())], ["doc_id", "shingles"])


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shared, either, size = [], [], []
        for x, y in zip(batch.column(2), batch.column(3)):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = np.concatenate([x, y])
            both.sort()
            shared.append(int((both[1:] == both[:-1]).sum()))
            either.append(len(both) - shared[-1])
            size.append(len(y))
        columns = [pa.array(c, pa.int64()) for c in (shared, either, size)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], ["centre", "class_id", "shared", "either", "size"])


def compare_with_centres(stars: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """Judge each (centre, class_id) on the full sets: ``near`` if similar enough, ``reachable`` if one step further at most."""
    # A member linked to one that the centre is linked to shares at least so much with the centre.
    reachable_percent = 2 * least_percent - 100
    x = sets.select(F.col("doc_id").alias("centre"), F.col("shingles").alias("x"))
    y = sets.select(F.col("doc_id").alias("class_id"), F.col("shingles").alias("y"))
    pairs = stars.join(x, "centre").join(y, "class_id").select("centre", "class_id", "x", "y")
    measured = pairs.mapInArrow(_overlaps, "centre long, class_id long, shared long, either long, size long")
    return measured.select(
        "centre",
        "class_id",
        "size",
        (100 * F.col("shared") >= least_percent * F.col("either")).alias("near"),
        (100 * F.col("shared") >= reachable_percent * F.col("either")).alias("reachable"),
    )


def _joining_links(block: pa.Table, least_percent: int) -> pa.Table:
    """Links between members that ask and members that answer, as few as join the same groups."""
    ids, asks, answers, near = (block[c].to_numpy() for c in ("class_id", "asks", "answers", "near"))
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in block["shingles"]]
    sizes = np.array([len(s) for s in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    codes = np.split(codes, np.cumsum(sizes)[:-1])
    answering = np.flatnonzero(answers)
    found = []
    if len(answering):
        pool = np.concatenate([codes[k] for k in answering])
        begins = np.cumsum(sizes[answering]) - sizes[answering]
        group = np.where(near, -1, np.arange(len(ids)))  # the centre joins its near members already
        held = np.zeros(len(values), dtype=bool)
        for k in np.flatnonzero(asks):
            if (group[answering] == group[k]).all():
                continue
            held[codes[k]] = True
            shared = np.add.reduceat(held[pool], begins, dtype=np.int64)
            held[codes[k]] = False
            similar = answering[100 * shared >= least_percent * (sizes[k] + sizes[answering] - shared)]
            others, first = np.unique(group[similar], return_index=True)
            new = others != group[k]
            found += [(ids[k], ids[j]) for j in similar[first[new]]]
            group[np.isin(group, others[new])] = group[k]
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def links_beside_centres(stars: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """Links (a, b) between members of one star of which the centre is linked to one at most.

    Members go to blocks by a hash.  Those not near the centre meet each other,
    and the reachable ones among them meet the near ones.
    """
    blocks = lambda which: F.ceil(F.coalesce(F.sum(F.when(which, F.col("size"))), F.lit(0)) / BLOCK_SHINGLES)
    near, reachable = F.col("near"), F.col("reachable") & ~F.col("near")
    counts = stars.groupBy("centre").agg(
        F.when(F.count_if(~near) > 1, blocks(~near)).otherwise(0).alias("n_far"),
        F.when(F.count_if(near) > 0, blocks(reachable)).otherwise(0).alias("n_reachable"),
        F.when(F.count_if(reachable) > 0, blocks(near)).otherwise(0).alias("n_near"),
    )
    own = lambda n: f"pmod(xxhash64(class_id), greatest({n}, 1))"
    meets = lambda n, row: f"if({n} > 0, transform(sequence(0, greatest({n}, 1) - 1), k -> {row}), array())"
    among_far = meets("n_far", f"struct('far' as kind, least(k, {own('n_far')}) as i, greatest(k, {own('n_far')}) as j, k >= {own('n_far')} as asks, k <= {own('n_far')} as answers)")
    to_near = meets("n_near", f"struct('near' as kind, {own('n_reachable')} as i, k as j, true as asks, false as answers)")
    from_reachable = meets("n_reachable", f"struct('near' as kind, k as i, {own('n_near')} as j, false as asks, true as answers)")
    places = F.expr(f"case when near then {from_reachable} when reachable then concat({among_far}, {to_near}) else {among_far} end")
    dealt = stars.join(counts.where("n_far > 0 or n_near > 0"), "centre").select("centre", "class_id", "near", F.explode(places).alias("place")).select("centre", "class_id", "near", "place.*")
    rows = dealt.join(sets.withColumnRenamed("doc_id", "class_id"), "class_id")
    return rows.groupBy("centre", "kind", "i", "j").applyInArrow(lambda block: _joining_links(block, least_percent), "a long, b long")


def near_duplicates(docs: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Group documents linked by near-equal shingle sets.

    Two sets are near-equal when they share at least ``least_percent`` of their
    union.  The bands find such pairs surely from about 80 on; below, they miss
    more and more of them.

    Reads ``doc_id`` and ``text`` and returns, per row, doc_id, n_shingles,
    component_id (the least doc_id that links reach) and kept (whether that is
    the row's own).  A null or blank text has an empty set and is linked with
    nothing.  Rows that repeat a doc_id count as one document and share one
    verdict.  A row without doc_id takes the component of equal sets, or null,
    and is kept only in the second case.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = docs.mapInArrow(_sketch, "doc_id long, n_shingles long, same binary, bands array<long>").checkpoint()

    # Equal sets form one class, named by its least document; only classes are compared.
    classes = rows.where("same is not null and doc_id is not null").groupBy("same").agg(F.min_by("bands", "doc_id").alias("bands"), F.min("doc_id").alias("class_id")).checkpoint()
    members = classes.select("class_id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = members.join(shared, "bucket").checkpoint()
    met = members.groupBy("class_id").agg(F.sum("size").alias("met"))
    members = members.join(met, "class_id").select("bucket", "class_id", "met").checkpoint()

    wanted = members.select(F.col("class_id").alias("doc_id")).distinct()
    sets = docs.join(wanted, "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, shingles binary").checkpoint()

    centres = members.groupBy("bucket").agg(F.max_by("class_id", F.struct("met", -F.col("class_id"))).alias("centre"))
    stars = members.join(centres, "bucket").where("class_id != centre").select("centre", "class_id").distinct()
    stars = compare_with_centres(stars, sets, least_percent).checkpoint()
    links = stars.where("near").select(F.col("centre").alias("a"), F.col("class_id").alias("b")).union(links_beside_centres(stars, sets, least_percent))
    named = components(links).select(F.col("node").alias("class_id"), F.col("component").alias("component_id"))
    classes = classes.join(named, "class_id", "left").select("same", F.coalesce("component_id", "class_id").alias("component_id"))
    out = rows.select("doc_id", "n_shingles", "same").join(classes, "same", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))
