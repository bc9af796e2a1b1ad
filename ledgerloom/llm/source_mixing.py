"""Mix the sources of a corpus to target weights by Poisson replication.

Each document is repeated a Poisson number of times whose mean brings its
source to the wanted share. The number is found by inverting the
distribution at a point hashed from the document's id and the seed, so a
rerun repeats the same documents. Built-in column functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.plans.versions import write_version
from ledgerloom.session import run_folder

# Above this mean a count is the sum of several draws with equal means, so
# that exp(-mean) stays exact and the inverted table short.
LARGEST_MEAN = 32


def _uniform(*keys: Column) -> Column:
    """A point in [0, 1) hashed from ``keys``."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11).cast("double") * F.lit(2.0**-53)


def _poisson_table(mean: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... for a mean up to ``LARGEST_MEAN``."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 12).cast("int")
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("upto"))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(
            p.alias("p"), F.concat(state["upto"], F.array(F.element_at(state["upto"], -1) + p)).alias("upto")
        )

    return F.aggregate(F.sequence(F.lit(1), last), start, add, lambda state: state["upto"])


def repetition_rates(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    temperature: float = 0.5,
    size: float = 1.0,
    source_col: str = "source",
) -> DataFrame:
    """The mean number of copies per source: ``source``, ``n_docs``, ``rate``.

    ``weights`` gives each source's relative weight (0 for sources it does
    not name); without it a source weighs its number of documents to the
    power ``temperature``. The mixture has ``size`` times as many documents
    as the input on average.
    """
    counts = docs.groupBy(F.col(source_col).alias("source")).agg(F.count(F.lit(1)).alias("n_docs"))
    if weights is None:
        weight = F.pow(F.col("n_docs"), F.lit(temperature))
    else:
        weight = sum((F.when(F.col("source") == s, w).otherwise(0.0) for s, w in weights.items()), F.lit(0.0))
    weighed = counts.withColumn("_weight", F.coalesce(weight, F.lit(0.0)))
    wanted = weighed.agg(F.sum("n_docs") * size / F.sum("_weight")).scalar()
    return weighed.select("source", "n_docs", (F.col("_weight") * wanted / F.col("n_docs")).alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    temperature: float = 0.5,
    size: float = 1.0,
    seed: int = 17,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Repeat documents so that sources reach their target weights, and
    shuffle the copies into one random order.

    Returns the columns of ``docs`` plus ``copy`` (1, 2, ... per document);
    see ``repetition_rates`` for the weights. A null source is a source of
    its own (weight 0 where ``weights`` is given). Rows with equal ids,
    null included, are repeated equally often. Texts are not looked at. An
    empty table gives an empty result. A ``copy`` column of ``docs`` is
    replaced.

    Only one small row per source is joined to the documents; written first,
    its real size decides whether it is broadcast. Copies are dealt by a
    hash of their own, so a large source spreads evenly.
    """
    docs = docs.drop("copy")
    draws = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    rates = (
        repetition_rates(docs, weights, temperature, size, source_col)
        .withColumn("_draws", draws)
        .select(
            F.col("source").alias("_source"), "_draws", _poisson_table(F.col("rate") / F.col("_draws")).alias("_upto")
        )
    )
    rates = write_version(rates, run_folder(docs.sparkSession, "source_mixing"), "rates")

    def drawn(draw: Column) -> Column:
        point = _uniform(F.col(id_col), F.lit(seed), draw)
        return F.size(F.filter("_upto", lambda p: p <= point))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("_draws")), F.lit(0), lambda n, draw: n + drawn(draw))
    return (
        docs.join(rates, docs[source_col].eqNullSafe(rates["_source"]))
        .withColumn("_copies", copies)
        .where("_copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .withColumn("_order", F.xxhash64(F.col(id_col), F.lit(seed + 1), F.col("copy")))
        .select(*docs.columns, "copy", "_order")
        .repartition("_order")
        .sortWithinPartitions("_order")
        .drop("_order")
    )
