"""Mix sources to target weights.

Every source gets a word budget; a source whose budget exceeds its size is read in complete
epochs first, and the rest of the budget is filled with a weighted sample without replacement
(Efraimidis and Spirakis, 2006): each document draws an exponential key scaled by its quality
weight, and documents are taken in key order until the budget is used up.

The order within a source is never sorted in one task. Keys fall into fixed bins whose word
counts are summed; only the bin in which a source's budget runs out is ordered row by row. That
yields one small row per source (the *plan*), and each document compares its key with it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.columns import read_documents, text_of, unit_interval, word_count
from quarry.session import stage_table

BINS = 4096


def text_quality(text: Column, words: Column) -> Column:
    """Sampling weight of a document: half for texts under 20 words or with implausible mean
    word length (tables of symbols, run-together junk), else 1."""
    mean = F.length(text) / F.greatest(words, F.lit(1))
    return F.when((words >= 20) & mean.between(3, 12), 1.0).otherwise(0.5)


def _keyed(docs: DataFrame, quality: Column | None, seed: int) -> DataFrame:
    """Add size, quality weight and sampling key; ``docs`` columns are kept in ``doc``."""
    text = text_of()
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                        F.col("doc_id"), F.col("source"), text.alias("text"),
                        (quality if quality is not None else F.lit(None)).cast("double")
                        .alias("given"),
                        word_count(text).alias("size"))
    weight = F.greatest(F.coalesce("given", text_quality(F.col("text"), F.col("size"))),
                        F.lit(1e-6))
    u = unit_interval(F.xxhash64("doc_id", "text", F.lit(seed)))
    # 1 - exp(-k) for the exponential key k = -ln(u) / weight: the same order, between 0 and 1.
    return sized.select("doc", "doc_id", "source", "size", (1 - F.pow(u, 1 / weight)).alias("key"))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   max_epochs: int) -> DataFrame:
    """Word budget per source from ``source, source_size``.

    Sources in code-point order (null last) weigh ``weights``, repeating. Together they get
    ``share`` times all words, none more than ``max_epochs`` times its own; what a source cannot
    use goes to the others by weight. That is a water level: target = min(cap, level * weight),
    and the level is the largest one reached when sources fill up in order of cap / weight.
    """
    whole = Window.partitionBy()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    picks = F.array(*[F.lit(float(w)) for w in weights])
    s = sizes.select("source", "source_size",
                     F.get(picks, (F.row_number().over(order) - 1) % len(weights)).alias("w"),
                     (F.col("source_size") * float(max_epochs)).alias("cap"),
                     (F.sum("source_size").over(whole) * float(share)).alias("all"))
    filled = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(filled.rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0.0))
    rest = F.sum("w").over(filled.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    s = s.withColumn("level", (F.col("all") - before) / rest)
    return s.select("source", "source_size", F.least(
        F.col("cap"), F.max("level").over(whole) * F.col("w")).alias("target"))


def mixing_plan(keyed: DataFrame, weights: Sequence[float], share: float,
                max_epochs: int) -> DataFrame:
    """One row per source: its target, complete epochs, and the key at which the rest ends."""
    keyed = stage_table(keyed.select("source", "doc_id", "key", "size",
                                     F.floor(F.col("key") * BINS).cast("int").alias("bin")),
                        "mix-keys")
    bins = keyed.groupBy("source", "bin").agg(F.sum("size").alias("words"))
    sizes = bins.groupBy("source").agg(F.sum("words").alias("source_size"))
    goal = F.round("target").cast("long")
    size = F.greatest("source_size", F.lit(1))
    targets = stage_table(source_targets(sizes, weights, share, max_epochs).select(
        "source", "source_size", "target", F.floor(goal / size).alias("epochs"),
        (goal - F.floor(goal / size) * size).alias("rest")), "mix-targets")
    t = targets.select(F.col("source").alias("s"), "rest")
    w = Window.partitionBy("source").orderBy("bin")
    last = (bins.withColumn("upto", F.sum("words").over(w))
            .join(t, F.col("source").eqNullSafe(F.col("s")))
            .where((F.col("rest") >= F.col("upto") - F.col("words"))
                   & (F.col("rest") < F.col("upto")))
            .select("s", F.col("bin").alias("b"),
                    (F.col("rest") - F.col("upto") + F.col("words")).alias("left")))
    # Rows that repeat a document share one key, so they are summed before they are ordered.
    near = (keyed.join(last, F.col("source").eqNullSafe(F.col("s")) & (F.col("bin") == F.col("b")))
            .groupBy("source", "key", "doc_id", "left")
            .agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n")))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("key", "doc_id"))
    cut = (near.withColumn("upto", upto)
           .where((F.col("left") >= F.col("upto") - F.col("words"))
                  & (F.col("left") < F.col("upto")))
           .select(F.col("source").alias("s"), F.col("key").alias("cut_key"),
                   F.col("doc_id").alias("cut_id"),
                   F.floor((F.col("left") - F.col("upto") + F.col("words")) / F.col("n"))
                   .alias("cut_words")))
    return (targets.join(cut, F.col("source").eqNullSafe(F.col("s")), "left")
            .select(F.col("source").alias("plan_source"), "source_size", "target", "epochs",
                    "cut_key", "cut_id", "cut_words"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                max_epochs: int = 2, quality: Column | None = None, seed: int = 0) -> DataFrame:
    """What a mix takes of every document.

    Returns ``doc`` (a struct of the input row), ``doc_id, size, source_size, target, taken``
    and ``copies``. ``taken`` counts words, repeats included; the document at which a source's
    budget runs out is taken in part, so each source meets its target. ``copies`` is the number
    of whole copies to emit (a part of at least half counts). ``quality`` is an optional
    sampling weight; without it ``text_quality`` is used.

    A null text counts no words, a null source is a source of its own, sorted last. Rows that
    repeat a document are mixed like documents and share its key. An empty table gives no rows.
    """
    keyed = _keyed(docs, quality, seed)
    plan = stage_table(mixing_plan(keyed, weights, share, max_epochs), "mix-plan")
    earlier = F.col("cut_key").isNotNull() & (
        (F.col("key") < F.col("cut_key"))
        | ((F.col("key") == F.col("cut_key")) & (F.col("doc_id") < F.col("cut_id"))))
    at_cut = (F.col("key") == F.col("cut_key")) & F.col("doc_id").eqNullSafe(F.col("cut_id"))
    extra = (F.when(earlier, F.col("size"))
             .when(at_cut, F.least("size", "cut_words")).otherwise(F.lit(0)))
    more = F.when(earlier, 1).when(at_cut & (F.col("cut_words") * 2 >= F.col("size")), 1).otherwise(0)
    return (keyed.join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
            .select("doc", "doc_id", "size", "source_size", "target",
                    (F.col("epochs") * F.col("size") + extra).cast("long").alias("taken"),
                    (F.col("epochs") + more).cast("int").alias("copies")))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources at 5 : 2 : 1 takes."""
    return mix_sources(read_documents(spark, data_dir)).drop("doc")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it."""
    return (mix_sources(docs).where("copies > 0")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("doc.*"))
