"""Ready-made runs of the corpus operators over the tables of a data folder.

Each function takes the session and a folder with ``documents``, ``embeddings`` or ``pages`` as
Parquet tables and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.byte_bpe import decode_tokens, encode_texts
from cadence.llm.components import stored
from cadence.llm.hard_negatives import mine_hard_negatives
from cadence.llm.html_text import extract_main_text
from cadence.llm.jaccard_join import jaccard_classes
from cadence.llm.mixing import mix_to_weights
from cadence.llm.packing import pack_examples
from cadence.llm.quality_rules import apply_quality_rules
from cadence.llm.repeated_spans import remove_repeats
from cadence.llm.sharding import shuffle_into_shards
from cadence.llm.vector_search import top_inner_products
from cadence.llm.warc import all_captures, build_index, read_payloads, write_archives
from cadence.llm.whitening import whiten
from cadence.llm.word_tokens import encode_words
from cadence.session import scratch_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ranks_path() -> str:
    """The rank file of the 50k byte vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def corpus_levels() -> dict:
    """Mixing levels of a document: its form (long or short), language and source."""
    return {"form": F.when(F.octet_length("text") >= 2000, "long").otherwise("short"), "lang": F.col("lang"), "source": F.col("source")}


# Long documents count double, and English as much as three other languages together.
CORPUS_WEIGHTS = {"form": {"long": 2.0}, "lang": {"en": 3.0}}


def document_words():
    """A document's length for mixing: its words, counted as runs between spaces and line breaks."""
    return F.when(F.octet_length("text") > 0, F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    coded = decode_tokens(encode_texts(docs, ranks_path()).drop("text"), ranks_path())
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents whose five-word n-gram sets are at least 80 percent alike."""
    return jaccard_classes(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    return apply_quality_rules(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 random shards of equal row counts, with size and checksum of each text."""
    sharded = shuffle_into_shards(_table(spark, folder, "documents"), 40)
    text = F.encode(F.coalesce("text", F.lit("")), "utf-8")
    return sharded.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                          F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products for each hundredth vector, among all others."""
    return top_inner_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read them back through the capture index, and describe each capture."""
    out = scratch_dir(spark, "warc")
    write_archives(_table(spark, folder, "pages"), f"{out}/archives")
    build_index(spark, f"{out}/archives", f"{out}/index")
    read = read_payloads(all_captures(spark, f"{out}/index")).withColumn("own_bytes", F.octet_length("payload").cast("long")).drop("payload")
    read = stored(read, spark, "payload-sizes")
    original = read.where("record_type = 'response'").groupBy("digest").agg(F.max("own_bytes").alias("payload_bytes"))
    return read.join(original, "digest").select("page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Half of the corpus by words, mixed to target weights; a document may be used twice."""
    return mix_to_weights(_table(spark, folder, "documents"), corpus_levels(), CORPUS_WEIGHTS, document_words(), share=0.5, epochs=2).drop("text")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats elsewhere in strings of 200 bytes, and a digest of the rest."""
    return remove_repeats(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector on the 32 leading principal axes, each scaled to variance one.

    Components count in steps of 1/64.
    """
    def step(x):
        return F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(x.cast("double") * 64).cast("long") + 1_000_000)

    vectors = _table(spark, folder, "embeddings").select("vec_id", F.transform("embedding", step).alias("embedding"))
    return whiten(vectors).withColumn("deviation", F.col("deviation").try_cast("long"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as tokens, each closed by id 1, packed into sequences of 2048; a checksum stands for a piece's tokens."""
    coded = encode_words(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return pack_examples(coded).select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                                       F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset")


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Ten hard negatives for each hundredth vector and each of its five positives.

    Every seventh vector's label moves on to the next of ten first, as noise that the mining has to bear.
    """
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(_table(spark, folder, "embeddings").withColumn("label", noisy), F.col("vec_id") % 100 == 0)
