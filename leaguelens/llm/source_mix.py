"""Mixing sources to target weights.

Every source has a weight and should supply that share of the corpus's words, but no source is
repeated more often than a maximum number of epochs. Capped water-filling finds the targets:
sources above their cap are clamped to it and the excess is shared among the others by weight,
until none is above. A source is then read a whole number of times, plus a seeded sample of its
documents for the remaining fraction; one document at the sample's edge is taken in part, so the
words of each source meet its target.

Rules for odd input: a null text has no words and is never taken; a null source is a source of
its own, the last one. Repeated rows count as separate documents. An empty table gives no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.llm.tables import stored

SAMPLE_BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: list[float], max_epochs: float = 3.0) -> DataFrame:
    """Target words for each row of `sources` (`source`, `source_size`), one row per source.

    Weights go to the sources in code-point order, repeating, nulls last. A source is clamped
    before another when its cap is lower for its weight, so in that order the level that the
    unclamped sources share follows from running totals. It is the fixed point of clamping and
    sharing the excess again. The window runs over the table of sources, not over documents.
    """
    if max_epochs < 1 or min(weights) <= 0:
        raise ValueError("weights must be positive and max_epochs at least 1")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = sources.select(
        "source", "source_size", (F.col("source_size") * F.lit(float(max_epochs))).alias("cap"),
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int")).alias("weight"))
    left = ranked.select(
        "*", (F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))).alias("words"),
        (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))).alias("share"))
    shared = F.col("words") / F.col("share")
    level = left.withColumn("level", F.first(F.when(shared * F.col("weight") <= F.col("cap"), shared), ignorenulls=True).over(every))
    return level.select("source", "source_size", F.when(
        F.col("source_size") == 0, F.lit(0.0)).otherwise(
        F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))).alias("target"))


def mix_sources(docs: DataFrame, weights: list[float], max_epochs: float = 3.0, seed: int = 1,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """How many words of each document the mix takes.

    Returns `doc_id, source, size, source_size, target, taken` and the columns in `keep`. `taken` is `size` times the whole
    repetitions, plus `size` again if the document is in the fractional sample (or a part of it at
    the sample's edge). The sample follows a seeded hash order. Bucket totals locate its edge, so
    only the edge's bucket is sorted, never a whole source.
    """
    sized = stored(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"), *keep), "mix-sizes")
    bucket = F.pmod("draw", F.lit(SAMPLE_BUCKETS))
    sums = sized.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
    totals = sums.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(totals, weights, max_epochs)
    plan = targets.select(
        "*", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).alias("whole")
    ).withColumn("rest", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long"))
    running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    edges = sums.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
    edges = edges.join(plan, edges["source"].eqNullSafe(plan["source"])).drop(plan["source"])
    edges = stored(edges, "mix-plan")
    # The plan has one row per source and bucket; its columns ride on a bucketed key, so a source
    # that holds a third of all rows is spread over its buckets.
    a, b = sized.withColumn("bucket", bucket).alias("a"), edges.alias("b")
    joined = a.join(b, (F.col("a.bucket") == F.col("b.bucket")) & F.col("a.source").eqNullSafe(F.col("b.source"))).select(
        "a.doc_id", "a.source", "a.size", "a.draw", "a.bucket", "b.source_size", "b.target", "b.whole", *[f"a.{c}" for c in keep],
        (F.col("b.rest") - F.col("b.before")).alias("room"), "b.words")
    on_edge = (F.col("room") > 0) & (F.col("room") < F.col("words"))
    in_order = Window.partitionBy("source", "bucket").orderBy("draw", "doc_id", "size", *keep).rowsBetween(
        Window.unboundedPreceding, -1)
    inner = joined.filter(on_edge).withColumn("part", F.greatest(F.lit(0), F.least(
        F.col("size"), F.col("room") - F.coalesce(F.sum("size").over(in_order), F.lit(0)))))
    outer = joined.filter(~on_edge).withColumn("part", F.when(F.col("room") > 0, F.col("size")).otherwise(0))
    return reduce(DataFrame.unionByName, [inner, outer]).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("whole") * F.col("size") + F.col("part")).cast("long").alias("taken"), *keep)


def mixed_documents(docs: DataFrame, weights: list[float], max_epochs: float = 3.0) -> DataFrame:
    """The mixed corpus of any documents, also of repeated rows and rows without a `doc_id`.

    Each row gets a key of its own, stored so that it stays the same, and meets what the mix takes of it.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "mix-rows")
    mix = stored(mix_sources(rows, weights, max_epochs, keep=("_row",)), "mix")
    return repeat_documents(rows, mix, "_row").select(*docs.columns)


def repeat_documents(docs: DataFrame, mix: DataFrame, key: str = "doc_id") -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the columns of `docs`.

    The last repetition of a document taken in part holds its first words only. `key`, a column
    of both tables, must be unique and not null; documents without words are not in the mix.
    """
    taken = mix.filter("taken > 0").select(F.col(key).alias("_id"), F.col("size").alias("_size"), F.col("taken").alias("_taken"))
    joined = docs.join(taken, docs[key] == taken["_id"]).withColumn(
        "_words", F.explode(F.expr("""concat(array_repeat(_size, cast(_taken div _size as int)),
                                              filter(array(_taken % _size), x -> x > 0))""")))
    head = F.regexp_extract("text", r"\A[\x20\x09-\x0D]*", 0)
    cut = F.concat(head, F.array_join(F.slice(F.split(F.substring(
        "text", F.length(head) + 1, F.length("text")), r"[\x20\x09-\x0D]+"), F.lit(1), F.col("_words").cast("int")), " "))
    text = F.when(F.col("_words") == F.col("_size"), F.col("text")).otherwise(cut)
    out = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
