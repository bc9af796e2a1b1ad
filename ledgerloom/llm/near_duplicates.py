"""Near-duplicate documents: SuperMinHash, banding, exact check, components.

A document is the set of its five-word shingles. Signatures come from
SuperMinHash (Ertl, 2017): every shingle owns a pseudo-random permutation of
the registers and offers each register its rank there plus a random
fraction; a document stops as soon as no later rank can win. Documents that
agree on a band of registers share a bucket, the members of a bucket are
compared on their whole shingle sets, and the links found are merged into
groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.wordhash import Words, mix, roll, slices
from ledgerloom.operators.components import connected_components
from ledgerloom.plans.versions import write_version
from ledgerloom.session import run_folder

SHINGLE = 5
REGISTERS = 128
ROWS_PER_BAND = 6
BANDS = REGISTERS // ROWS_PER_BAND
BLOCK = 500  # members of one bucket that are compared with as many others in one task
BLOCK_SHINGLES = 1 << 20  # and their shingles
COLUMNS = 4096  # shingles compared at once
_ELEMENT_BITS = 52


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text: (text number, shingle hash), sorted.

    A text with fewer than five words has its whole sequence as its only
    shingle; one without words has none. Takes at most 4,096 texts.
    """
    words = Words(texts, lower=True)
    start, hashes = words.windows(SHINGLE)
    owner = words.owner()
    count = np.diff(words.first)
    owners, found = [owner[start]], [hashes]
    for n in range(1, SHINGLE):
        short = np.flatnonzero(count == n)
        if len(short):
            found.append(roll(words.hashes, n)[words.first[short]])
            owners.append(short)
    doc = np.concatenate(owners).astype(np.uint64) << np.uint64(_ELEMENT_BITS)
    keys = np.unique(doc | (np.concatenate(found) >> np.uint64(64 - _ELEMENT_BITS)))
    return (keys >> np.uint64(_ELEMENT_BITS)).astype(np.int64), keys & np.uint64((1 << _ELEMENT_BITS) - 1)


def super_minhash(doc: np.ndarray, elements: np.ndarray, docs: int) -> np.ndarray:
    """One row of registers per document; equal with a probability of the
    Jaccard similarity of two sets."""
    registers = np.full(docs * REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    seed = mix(elements + np.uint64(1))
    first, stride = seed & np.uint64(REGISTERS - 1), (seed >> np.uint64(8)) | np.uint64(1)
    base = doc.astype(np.uint64) * np.uint64(REGISTERS)
    for rank in range(REGISTERS):
        # an odd stride visits every register once, so this is the element's permutation
        place = base + ((first + np.uint64(rank) * stride) & np.uint64(REGISTERS - 1))
        value = np.uint64(rank << 57) | (mix(seed + np.uint64(rank)) >> np.uint64(7))
        np.minimum.at(registers, place.astype(np.int64), value)
        if rank < 3 or (rank % 4 == 3 and rank + 1 < REGISTERS):
            open_ = registers.reshape(docs, REGISTERS).max(axis=1) >= np.uint64((rank + 1) << 57)
            left = open_[(base // np.uint64(REGISTERS)).astype(np.int64)]
            if not left.any():
                break
            base, seed, first, stride = base[left], seed[left], first[left], stride[left]
    return registers.reshape(docs, REGISTERS)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        n = part.num_rows
        doc, elements = shingle_sets(part.column("text"))
        size = np.bincount(doc, minlength=n)
        registers = super_minhash(doc, elements, n)
        used = registers[:, : BANDS * ROWS_PER_BAND].reshape(n, BANDS, ROWS_PER_BAND)
        band = np.broadcast_to(mix(np.arange(BANDS, dtype=np.uint64)), (n, BANDS)).copy()
        for row in range(ROWS_PER_BAND):
            band = mix(band + used[:, :, row])
        marks = []
        for salt in (1, 2):  # two order-free sums identify the whole set
            total = np.zeros(n, np.uint64)
            np.add.at(total, doc, mix(elements * np.uint64(2) + mix(np.array([salt], np.uint64))))
            marks.append(pa.array(total.view(np.int64)))
        yield pa.record_batch(
            [
                part.column("doc_id"),
                pa.array(size, pa.int64()),
                *marks,
                pa.FixedSizeListArray.from_arrays(pa.array(band.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64())),
            ],
            names=["doc_id", "n_shingles", "mark_1", "mark_2", "bands"],
        )


_SKETCH = "doc_id long, n_shingles long, mark_1 long, mark_2 long, bands array<long>"


def _shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles every two sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = (np.cumsum(count > 1) - 1)[place]
    several = np.flatnonzero(count[place] > 1)
    several = several[np.argsort(column[several], kind="stable")]
    owner, column = owner[several], column[several]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [low, low + COLUMNS]))
        held = np.zeros((len(sets), COLUMNS), np.float32)
        held[owner[part], column[part] - low] = 1
        both += held @ held.T
    return both.astype(np.float64)


def _links(percent: int):
    """The fewest links that join the members of a block as far as their
    whole shingle sets allow, leaving out what is joined already."""

    def links(table: pa.Table) -> pa.Table:
        node = table.column("node").to_numpy()
        group, member = np.unique(table.column("component").to_numpy(), return_inverse=True)
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("elements")]
        size, both = np.array([len(x) for x in sets], np.float64), _shared_shingles(sets)
        alike = 100 * both >= percent * (np.add.outer(size, size) - both)
        left, right = np.nonzero(alike & (member[:, None] != member[None]))
        link = np.full((len(group), len(group)), -1)  # one link between every two groups
        link[member[left], member[right]] = np.arange(len(left))
        unseen, chosen = np.ones(len(group), bool), []
        while unseen.any():
            reached = [int(np.argmax(unseen))]
            unseen[reached] = False
            for at in reached:  # grows while it is read
                new = np.flatnonzero((link[at] >= 0) & unseen)
                unseen[new] = False
                reached += new.tolist()
                chosen += link[at, new].tolist()
        return pa.table({"a": node[left[chosen]], "b": node[right[chosen]]} if chosen else {"a": node[:0], "b": node[:0]})

    return links


def _centres(members: DataFrame, links: DataFrame) -> DataFrame:
    """One member of each group in a bucket, that with the most links."""
    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("links"))
    rated = F.struct(F.coalesce("links", F.lit(0)), "node", "n_shingles")
    best = members.join(degree, "node", "left").groupBy("bucket", "component").agg(F.max(rated).alias("best"))
    return best.select("bucket", "component", "best.node", "best.n_shingles")


def _blocks(members: DataFrame) -> DataFrame:
    """Deal the members of each bucket to blocks of bounded size: its largest
    group to the first ``main`` ones, all others to the ``rest`` after them."""
    load = F.sum(F.lit(1 / BLOCK) + F.col("n_shingles") / BLOCK_SHINGLES).alias("load")
    groups = members.groupBy("bucket", "component").agg(load)
    largest = F.max(F.struct("load", "component")).alias("largest")
    sizes = groups.groupBy("bucket").agg(largest, F.sum("load").alias("load"))
    sizes = sizes.select(
        "bucket",
        F.col("largest.component").alias("first"),
        F.ceil("largest.load").cast("int").alias("main"),
        F.greatest(F.ceil(F.col("load") - F.col("largest.load") - 1e-6), F.lit(1)).cast("int").alias("rest"),
    )
    hashed = F.xxhash64("node")
    own = F.when(F.col("component") == F.col("first"), F.pmod(hashed, "main")).otherwise(F.col("main") + F.pmod(hashed, "rest"))
    return members.join(sizes, "bucket").withColumn("own", own.cast("int"))


def _element_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        doc, elements = shingle_sets(part.column("text"))
        cuts = np.searchsorted(doc, np.arange(part.num_rows + 1))
        sets = [elements[low:high].tobytes() for low, high in zip(cuts, cuts[1:])]
        yield pa.record_batch([part.column("doc_id"), pa.array(sets, pa.binary())], names=["node", "elements"])


def group_near_duplicates(
    docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at
    least ``percent`` / 100, directly or through other documents.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of the
    set), ``component_id`` (smallest id in the group) and ``kept`` (whether
    the row is that document). A null or wordless text has no shingles and is
    linked with nothing; short texts are compared as a whole. Rows that share
    an id count as one document. A null id is never a group's smallest id;
    where a group has no other, ``component_id`` is null. Other columns are
    ignored, and an empty table gives an empty result.

    At a similarity of 0.85, a pair shares no band with a probability of
    5e-5; every shared band leads to a comparison of the full sets. Equal sets are
    merged first, so a set that a third of the documents share is one node.
    A bucket is compared in blocks of at most about ``BLOCK`` members, and a
    block gives no more links than it has members. Where a bucket has several
    blocks, one member of each group found is compared with those of the
    other groups first, and then only what is still apart, so the work on a
    large group of near copies grows with its size.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near_duplicates")
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sketches = write_version(texts.mapInArrow(_sketch, _SKETCH), folder, "sketches")
    smallest = sketches.where("n_shingles > 0").groupBy("mark_1", "mark_2").agg(F.min("doc_id").alias("doc_id"))
    nodes = write_version(
        sketches.join(smallest, ["mark_1", "mark_2", "doc_id"]).dropDuplicates(["mark_1", "mark_2", "doc_id"]),
        folder,
        "nodes",
    )
    members = nodes.select(F.col("doc_id").alias("node"), "n_shingles", F.explode("bands").alias("bucket"))
    # buckets of several nodes; those with equal members count once
    shared = (
        members.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("node")).alias("who"), F.sum("n_shingles").alias("shingles"))
        .where("size > 1")
        .groupBy("size", "who", "shingles")
        .agg(F.min("bucket").alias("bucket"))
    )
    blocks = F.ceil(F.col("size") / BLOCK + F.col("shingles") / BLOCK_SHINGLES).cast("int")
    shared = write_version(
        members.join(shared.select("bucket", blocks.alias("blocks")), "bucket"), folder, "buckets"
    )
    # few documents share a bucket; a written list lets Spark see how few, and leave the texts where they are
    likely = write_version(shared.select(F.col("node").alias("doc_id")).distinct(), folder, "likely")
    sets = write_version(
        texts.join(likely, "doc_id").mapInArrow(_element_sets, "node long, elements binary"), folder, "sets"
    ).dropDuplicates(["node"])

    def link(placed: DataFrame, name: str) -> DataFrame:
        rows = placed.select("node", "component", "bucket", "low", "high").join(sets, "node")
        found = rows.groupBy("bucket", "low", "high").applyInArrow(_links(percent), "a long, b long")
        return write_version(found.distinct(), folder, f"links={name}")

    def groups(links: DataFrame, name: str) -> DataFrame:
        return connected_components(links, f"{folder}/components={name}")

    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    links = link(shared.select("*", F.col("node").alias("component"), own.alias("low"), own.alias("high")), "blocks")
    components = groups(links, "blocks")
    # only buckets of several blocks can have links left: first between the
    # centres of groups, until these join nothing more, then between all others
    large = shared.where("blocks > 1 and node is not null").select("bucket", "node", "n_shingles")
    if not large.isEmpty():
        step, centres = 0, True
        while True:
            # written, since each pass reads them several times
            members = large.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
            members = write_version(members, folder, f"members={step}")
            apart = members.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a <> b")
            members = members.join(apart.select("bucket"), "bucket", "left_semi")
            dealt = _blocks(_centres(members, links) if centres else members)
            every = F.sequence(F.lit(0), F.col("main") + F.col("rest") - 1)
            rest = F.sequence("main", F.col("main") + F.col("rest") - 1)
            other = F.explode(F.when(F.col("own") < F.col("main"), rest).otherwise(every))
            dealt = dealt.withColumn("other", other).withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
            found = link(dealt, str(step))
            joined = not found.isEmpty()
            if joined:
                links = links.union(found)
                components = groups(links, str(step))
            if not centres:
                break
            centres, step = joined, step + 1
    return (
        sketches.join(nodes.select("mark_1", "mark_2", F.col("doc_id").alias("node")), ["mark_1", "mark_2"], "left")
        .join(components, "node", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).otherwise(F.col("doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
