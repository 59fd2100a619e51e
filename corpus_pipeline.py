"""From raw documents to token ids: five stages, each written before the next one reads it.

``run`` applies the stages to a folder's ``documents`` table.  Every stage takes all rows that the
one before kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.byte_bpe import encode_texts
from cadence.llm.components import stored
from cadence.llm.jaccard_join import jaccard_classes
from cadence.llm.mixing import mix_to_weights
from cadence.llm.quality_rules import apply_quality_rules
from cadence.llm.queries import CORPUS_WEIGHTS, corpus_levels, document_words, ranks_path
from cadence.llm.repeated_spans import remove_repeats
from cadence.operators.joins import bounded_broadcast

DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return apply_quality_rules(docs).where("kept").select(*DOCUMENT)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each class of near duplicates: that with the smallest id, a null id last.

    Ids may repeat or be null, so rows are told apart by a key of their own, stored with them.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.monotonically_increasing_id().alias("row"))
    keyed = stored(docs.select(*DOCUMENT, key.alias("key")), spark, "keyed")
    extra = jaccard_classes(keyed, id_col="key").where("key.row <> component_id.row").select("key.row")
    extra = bounded_broadcast(stored(extra, spark, "duplicates"))
    return keyed.join(extra, keyed["key.row"] == extra["row"], "left_anti").select(*DOCUMENT)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur elsewhere too; documents of which nothing is left go.

    A cut can split a character of several bytes; what is left of it goes as well.
    """
    text = F.try_validate_utf8(F.col("kept_bytes").cast("string"))
    whole = F.coalesce(text, F.replace(F.make_valid_utf8(F.col("kept_bytes").cast("string")), F.lit("�"), F.lit("")))
    kept = remove_repeats(docs).withColumn("text", F.when(F.col("n_removed") > 0, whole).otherwise(F.col("text")))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).where(F.length(F.trim("text")) > 0).select(*DOCUMENT)


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix what is left to the target weights of the corpus."""
    return mix_to_weights(docs, corpus_levels(), CORPUS_WEIGHTS, document_words(), share=0.8).select(*DOCUMENT)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs, ranks_path()).select("doc_id", "lang", "source", "token_ids")


STAGES = [("quality rules", quality), ("n-gram Jaccard join", near_duplicates), ("suffix-array dedup", repeated_passages),
          ("mixing to target weights", mixture), ("byte-level BPE encoding", tokens)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on ``documents`` in ``folder``; return the last one's table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), spark, name.replace(" ", "-"))
    return docs
