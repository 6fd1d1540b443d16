"""The text operators applied to a folder of corpus tables, as ``query(spark, data_dir)``.

The folder holds ``documents`` (``doc_id``, ``text``, ``lang``, ``source``),
``labels`` (``doc_id``, ``quality``, ``toxic``), ``embeddings`` (``vec_id``,
``embedding``) and ``pages`` (``page_id``, ``url``, ``html``). Models that are measured on held-out documents never learn
from them: a document's fold is the CRC-32 of its ``doc_id`` as text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagedoor.llm import (context_tree, jaccard_join, language_id, licenses, mixing, packing, quality_rules, secrets,
                           toxicity, url_blocks)
from stagedoor.llm.frames import read_table, written
from stagedoor.llm.topk_search import largest_inner_products
from stagedoor.llm.url_blocks import Rule

# Share of the corpus wanted in each language.
LANGUAGE_SHARES = {"en": 0.50, "de": 0.20, "fr": 0.17, "es": 0.13}
SEQUENCE_TOKENS = 2048
URL_RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"),
             Rule("allow", "org", "/fr/")]


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is in ``fold``; never for one without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False)).alias("held_out")


def tokenizer_file() -> str:
    """The word-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def good_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents labelled as good, with their language as the ``domain``."""
    good = read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id").distinct()
    return read_table(spark, data_dir, "documents").select("doc_id", F.col("lang").alias("domain")).join(good, "doc_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs, held_out = read_table(spark, data_dir, "documents"), _held_out(5, 0)
    model = toxicity.fit_sentence_model(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, by fixed patterns and by the formats learned from their finds."""
    docs = read_table(spark, data_dir, "documents")
    return secrets.scan_secrets(docs, secrets.learn_formats(docs))


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document so that languages reach their wanted shares of tokens."""
    return mixing.mix_documents(
        read_table(spark, data_dir, "documents"), good_by_language(spark, data_dir), LANGUAGE_SHARES)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces packed into training sequences."""
    return packing.pack_sequences(
        read_table(spark, data_dir, "documents"), tokenizer_file(), SEQUENCE_TOKENS).drop("used", "gap")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others, in whole 64ths."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    usable = "NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    vectors = read_table(spark, data_dir, "embeddings").filter(usable).select("vec_id", steps.alias("vector"))
    return largest_inner_products(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, with its source as the host."""
    return quality_rules.judge_quality(read_table(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is blocked, by rules and by the links that pages declare."""
    pages = read_table(spark, data_dir, "pages")
    links = url_blocks.links_in_html(pages).union(url_blocks.secure_forms(pages))
    return url_blocks.filter_urls(pages, links, URL_RULES)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates each document is in, and its number of similar texts."""
    found = jaccard_join.similar_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "class_id", "n_links")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs, held_out = read_table(spark, data_dir, "documents"), _held_out(3, 1)
    known = language_id.language_dictionaries(docs.filter(~held_out))
    return language_id.identify_language(docs, known).select("doc_id", held_out, "lang_pred", "score", "sure")


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a context tree learned from six sevenths of them."""
    docs, held_out = read_table(spark, data_dir, "documents"), _held_out(7, 2)
    counts = written(context_tree.corpus_counts(docs.filter(~held_out)), "corpus-counts")
    scores = context_tree.score_texts(docs, counts)
    return scores.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses each document names or is put under; the score is 1 for a named one, else the closest notice's share."""
    found = licenses.find_licenses(read_table(spark, data_dir, "documents"))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    named = F.size("phrases") > 0
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        listed(F.col("phrases.label")).alias("base_labels"),
        listed(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(named, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"))
