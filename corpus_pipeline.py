"""From raw documents to token files: quality rules, near duplicates, decontamination, mixing, tokens.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. Its result is written to
a table in the shared folder and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.llm import decontamination, jaccard_join, mixing, rules, token_store
from landfall.llm.common import store
from landfall.llm.queries import END_OF_DOCUMENT, MIXTURE, default_tokenizer, label_domains
from landfall.session import run_dir
from landfall.tables import table


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return rules.keep_good(docs, table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return jaccard_join.keep_one_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontamination.remove_contaminated(docs, table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that the domains meet their target shares of tokens."""
    return mixing.mix_documents(docs, label_domains(table(spark, folder, "labels")), MIXTURE)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token files and return each document's place in them."""
    path = run_dir(spark, "tokens")
    token_store.write_tokens(docs, path, default_tokenizer(), END_OF_DOCUMENT)
    return token_store.read_documents(spark, path, with_ids=False)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
