"""The text operators applied to the tables of a folder.

Each function takes ``(spark, folder)``, where ``folder`` holds ``documents.parquet``,
``benchmark.parquet`` and ``labels.parquet``, and returns the operator's whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import alignment, copies, decontamination, jaccard_join, licenses, mixing, ordinal, rules, shards, token_store
from landfall.llm.common import store
from landfall.session import run_dir
from landfall.tables import table

END_OF_DOCUMENT = 2


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document, one row for each."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into a token table and read the documents back from it:
    position of the first id, number of ids and their checksum."""
    path = run_dir(spark, "tokens")
    token_store.write_tokens(table(spark, folder, "documents"), path, default_tokenizer(), END_OF_DOCUMENT)
    return token_store.read_documents(spark, path, with_ids=False)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    measured = store(rules.measure(table(spark, folder, "documents").select("doc_id", "lang", "text")), "rule-measures")
    judged = rules.judge(measured, rules.calibrate(measured, table(spark, folder, "labels")))
    return judged.select("doc_id", *[F.col("measures")[m].alias(m) for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                         "base_failed", "kept", "lang", "severity", "cutoff")


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of 8, with row counts that differ by one at most."""
    placed = shards.assign_shards(table(spark, folder, "documents"), shards=8, slack=0.0)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "home_shard")


def decontamination_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with its coverage and tiles."""
    docs = decontamination.match_benchmark(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return docs.select("doc_id", F.explode("matches").alias("m")).select(
        "doc_id", "m.item_id", "m.coverage", F.size("m.tiles").alias("n_tiles"), "m.tiles"
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document and its number of similar texts."""
    return jaccard_join.near_duplicates(table(spark, folder, "documents"))


# Target shares of tokens in the training mixture.
MIXTURE = {"clean": 0.97, "poor": 0.02, "toxic": 0.01}


def label_domains(labels: DataFrame) -> DataFrame:
    """``doc_id, domain``: toxic, else poor or clean by the quality label."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", domain.alias("domain"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Domain posterior, rate and number of copies of every document in the mixture."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mixture(docs, label_domains(table(spark, folder, "labels")), MIXTURE)


def graded_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document: 0 toxic, 1 poor, 2 good."""
    labels = table(spark, folder, "labels")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return ordinal.grade_texts(table(spark, folder, "documents").select("doc_id", "text"), labels.select("doc_id", grade.alias("grade")))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return copies.mark_copies(table(spark, folder, "documents"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level and the SentencePiece tokenizer cut every document."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return alignment.align_tokenizers(table(spark, folder, "documents"), default_tokenizer(), pieces)
