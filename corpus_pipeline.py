"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. All but
the last keep the columns of ``documents``. Every result is written as Parquet
and read again as the next stage's documents, so a failure costs one stage.
Columns that a stage does not need pass through it whatever their names, repeated
rows are handled as the operators state, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagedoor.llm import jaccard_join, mixing, packing, queries, secrets, toxicity
from stagedoor.llm.frames import read_table, written


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove toxic documents."""
    return toxicity.drop_toxic(docs, toxicity.fit_sentence_model(docs, read_table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    # The other columns travel as one, so that none clashes with what the search adds.
    others = F.struct("doc_id", *[name for name in docs.columns if name not in ("doc_id", "text")]).alias("kept")
    found = jaccard_join.similar_documents(docs.select("doc_id", "text", others)).filter("is_first")
    return found.select([F.col("text") if name == "text" else F.col(f"kept.`{name}`") for name in docs.columns])


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; ``n_chars``, where there is one, follows the new text."""
    redacted = secrets.redact_secrets(docs, secrets.learn_formats(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents until the languages have their wanted shares of tokens."""
    return mixing.repeat_documents(docs, queries.good_by_language(spark, data_dir), queries.LANGUAGE_SHARES)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences."""
    return packing.pack_sequences(docs, queries.tokenizer_file(), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
