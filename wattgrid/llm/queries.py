"""Ready-made corpus jobs of ``(spark, data_dir)`` over the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm import (licenses, line_dedup, manifest, packing, page_text, quality, resharding, shingle_join,
                          subword, token_records, toxicity, vector_links, whitening)
from wattgrid.llm.numbering import number_within
from wattgrid.session import new_run_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base statistics and keep verdict of every document.

    The trusted target collection are the documents labelled as good.
    """
    docs = read(spark, data_dir, "documents")
    trusted = read(spark, data_dir, "labels").where(F.col("quality") == 1)
    ratios = quality.log_ratios(docs, trusted)
    return quality.score_documents(docs, ratios)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicate texts that each document belongs to."""
    return shingle_join.near_duplicates(read(spark, data_dir, "documents"))


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the lines that many documents share."""
    rows = line_dedup.drop_shared_lines(read(spark, data_dir, "documents"))
    return rows.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 1024 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def reshard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents stored by source in 16 uneven shards, moved to 24 even ones."""
    docs = read(spark, data_dir, "documents").withColumn(
        "stored_in", F.pmod(F.xxhash64("source"), F.lit(16)).cast("int"))
    rows = resharding.reshard(docs, "stored_in", 24).rows.select(
        "doc.doc_id", "size", F.crc32(F.coalesce("doc.text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"))
    return number_within(rows, "shard", ["doc_id", "text_crc32"], "slot").withColumn(
        "grown_shard", F.lit(None).cast("int"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names."""
    return licenses.scan_licences(read(spark, data_dir, "documents"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Every fifth document, by hash, is kept out of training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    return toxicity.fit_toxicity(docs, read(spark, data_dir, "labels").where(~held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model fitted on the others."""
    docs = read(spark, data_dir, "documents")
    scores = toxicity.score_toxicity(docs, toxicity_model(spark, docs, data_dir))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def subword_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded subword ids of every document, with the checksum of the text they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = subword.encode_texts(read(spark, data_dir, "documents"), model, seed=17)
    return subword.decode_texts(encoded, model).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_ids"),
        F.crc32(F.col("text").cast("binary")).alias("decoded_crc32"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding among those of its label."""
    return vector_links.link_vectors(read(spark, data_dir, "embeddings"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text of every web page."""
    texts = page_text.extract_main_text(read(spark, data_dir, "pages"), page_text.fit_page_model())
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def token_record_files(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Index of the record files that hold the token ids of every document."""
    return token_records.write_records(
        read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"),
        location or new_run_dir(spark, "token-records")).select("doc_id", "start", "n_tokens", "ids_crc32")


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash tree of the documents, and what it says when some were changed.

    Every seventh document, by hash, is read back with a wrong length; folding
    its leaf with the stored siblings must miss the root.
    """
    docs = read(spark, data_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    found_chars = F.when(changed, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    found = manifest.digest_fields([found_chars if f == "n_chars" else f for f in fields])
    rows = manifest.build_manifest(docs, manifest.digest_fields(fields), "lang", "doc_id",
                                   {"found": F.when(changed, found)})
    folded = rows.withColumn("folded_root", manifest.fold(F.coalesce("found", "leaf"), F.col("siblings")))
    return folded.select("doc_id", "leaf", "subroot", "root",
                         F.sha2(manifest.siblings_text(F.col("siblings")), 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 leading whitened coordinates of every embedding."""
    return whitening.whiten(read(spark, data_dir, "embeddings"))
