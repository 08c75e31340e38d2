"""A training corpus from raw documents, in five stages.

Each stage takes `(spark, docs, root)`, works on all that the stage before kept, and returns a
DataFrame that is written as Parquet and read again for the next one. All but the last keep the
columns of `documents`, and any others as they are, whatever their names.

Rules for odd input: documents with a null or empty text have no letters and go in the first stage. Of
repeated rows one stays, as of all near duplicates, also where `doc_id` is null or shared. An empty
table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.llm import byte_bpe, language_id, personal_data, shingle_join, source_mix
from leaguelens.llm.jobs import MAX_EPOCHS, SOURCE_WEIGHTS, rank_file
from leaguelens.llm.tables import stored
from leaguelens.sources.tables import read_table


COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def carrying_others(stage: Stage) -> Stage:
    """Packs columns that the stages do not know into one, so that none can clash with a stage's own."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        others = [c for c in docs.columns if c not in COLUMNS]
        if not others:
            return stage(spark, docs, root)
        packed = docs.select(*[c for c in docs.columns if c in COLUMNS], F.struct(*[F.col(f"`{c}`") for c in others]).alias("other_columns"))
        out = stage(spark, packed, root)
        return out.select(*[F.col(f"other_columns.`{c}`").alias(c) if c in others else F.col(c) for c in docs.columns])

    return run_stage


@carrying_others
def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters; name the language of the others by the model, where it was
    missing. It stays null if no document has a language to learn from."""
    model = language_id.train(spark, docs.select("doc_id", "text", "lang"), rank_file("byte_bpe_multi_50k"))
    told = F.col("lang_pred") != language_id.UNDETERMINED
    lettered = language_id.identify(spark, docs, model).filter(told | F.col("text").rlike(r"\p{L}"))
    return lettered.withColumn("lang", F.coalesce("lang", F.when(told, F.col("lang_pred")))).select(*docs.columns)


def with_row_ids(docs: DataFrame) -> DataFrame:
    """Add `row_id`: the `doc_id`, or a new number above all of them where it is null or shared.

    Only rows that need a new number are stored with it; usually there are none.
    """
    shared = stored(docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null").select(F.col("doc_id").alias("shared_id")), "shared-ids")
    if shared.isEmpty():
        return docs.withColumn("row_id", F.col("doc_id").cast("long"))
    same = F.col("doc_id").eqNullSafe(F.col("shared_id"))
    above = (docs.agg(F.max("doc_id")).first()[0] or 0) + 1
    renamed = stored(docs.join(shared, same, "left_semi").withColumn("row_id", F.monotonically_increasing_id() + above), "renumbered-rows")
    return docs.join(shared, same, "left_anti").withColumn("row_id", F.col("doc_id").cast("long")).unionByName(renamed)


@carrying_others
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group: that with the smallest id."""
    rows = with_row_ids(docs)
    groups = shingle_join.link_documents(spark, rows.select(F.col("row_id").alias("doc_id"), "text"))
    copies = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("row_id"))
    return rows.join(copies, "row_id", "left_anti").select(*docs.columns)


@carrying_others
def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind."""
    found = personal_data.find_personal_data(spark, docs, personal_data.train(docs))
    return personal_data.redact(found).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


@carrying_others
def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or thin out each source to its weight."""
    return source_mix.mixed_documents(docs, SOURCE_WEIGHTS, MAX_EPOCHS)


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every text, ready for training: `doc_id, source, lang, n_tokens, token_ids`."""
    return byte_bpe.encode(spark, docs.select("doc_id", "source", "lang", "text"), rank_file()).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below `root`."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name}")
    return docs
