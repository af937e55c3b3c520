"""The corpus operators applied to a folder of tables, with production settings.

Each job takes ``(spark, tables_dir)`` and reads ``documents`` (``doc_id``,
``text``, ``lang``, ``source``), ``labels``, ``benchmark`` or ``pages`` from it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import tables
from ..session import scratch_path, stage
from . import (
    decontaminate,
    mixing,
    ngram_lm,
    passage_quality,
    piece_counts,
    private_data,
    rules,
    sharding,
    simhash,
    token_store,
    warc,
    whitening,
)


#: The folder that holds this library.
LIBRARY = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table.  Python workers that see the library's folder (local runs, a
    shared installation) then also import the library from it."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", LIBRARY)
    return tables.load(spark, tables_dir, name)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into token files and read every document's place,
    length and checksum back from them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    path = scratch_path(spark, "tokens")
    token_store.write_tokens(load(spark, tables_dir, "documents"), path, tokenizer, end_id=2)
    return token_store.read_documents(spark, path)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(load(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def test_set_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document shares with the benchmark's items."""
    found = decontaminate.find_test_phrases(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "spans")


def even_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes, equal texts together."""
    placed = sharding.assign_shards(load(spark, tables_dir, "documents").withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary"))), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def content_kind(text: str) -> Column:
    """A coarse topic from the whole text: legal notes, contacts, figures or prose."""
    text = F.coalesce(text, F.lit(""))
    kinds = F.when(text.contains("License"), "legal").when(text.contains("@"), "contacts")
    return kinds.when(text.rlike("[0-9]{6}"), "figures").otherwise("prose")


def balanced_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's chance in a half-size sample with tempered source, language
    and topic shares, and whether it is in it."""
    docs = load(spark, tables_dir, "documents").withColumn("topic", content_kind("text"))
    mixed = mixing.sample_mixture(docs, ["source", "lang", "topic"], share=0.5)
    return mixed.select("doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled")


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All documents labelled good and not toxic.

    The ids' hashes are marked in a table of at most 2**20 words of 64 bits, which every
    machine gets, so that hardly any other document's text is moved to be joined.
    """
    good = labels.filter("quality = 1 and toxic = 0").select("doc_id").distinct()
    place = F.xxhash64(F.col("doc_id").cast("string"))
    word, bit = F.shiftrightunsigned(place, 44), F.pmod(place, F.lit(64)).cast("int")
    marks = good.groupBy(word.alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(pmod(xxhash64(cast(doc_id as string)), 64)))")).alias("bits"))
    likely = docs.withColumn("word", word).join(F.broadcast(marks), "word").filter(F.getbit("bits", bit) == 1)
    return likely.select(*docs.columns).join(good.hint("merge"), "doc_id", "left_semi")


def rule_verdicts(spark: SparkSession, tables_dir: str, lost: float = 0.005) -> DataFrame:
    """Rule counts and verdict of every document.

    The trusted corpus is four fifths of the documents labelled good and not toxic; the
    score's threshold is the one that costs the remaining fifth the share ``lost``.
    """
    docs = load(spark, tables_dir, "documents")
    trusted = stage(trusted_documents(docs.select("doc_id", "text"), load(spark, tables_dir, "labels")), spark, "trusted")
    ratios = rules.fit_log_ratios(docs, trusted.filter(~held_out("doc_id", 5, 0)), buckets=1 << 14)
    threshold = rules.threshold_for(trusted.filter(held_out("doc_id", 5, 0)), ratios, lost)
    judged = rules.apply_rules(docs, ratios, threshold)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether the id's fold, its CRC-32 as text modulo ``folds``, is ``fold``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> passage_quality.AttentionModel:
    """A quality model learnt from two thirds of the labels."""
    labels = load(spark, tables_dir, "labels").filter(~held_out("doc_id", 3, 1))
    return passage_quality.train(docs, labels.select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = load(spark, tables_dir, "documents")
    scored = passage_quality.with_quality(docs, quality_model(spark, docs, tables_dir))
    return scored.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", "predicted")


def derived_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WARC metadata and conversion records of every stored page, dated by when its file was stored."""
    stored = F.to_utc_timestamp("_metadata.file_modification_time", F.current_timezone())
    pages = load(spark, tables_dir, "pages").withColumn("date", F.date_format(stored, "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    return warc.derive_records(pages.withColumnsRenamed({"url": "uri", "html": "body"}))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a word-pair model of nine tenths of them."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text", held_out("doc_id", 10, 0).alias("held_out"))
    model = ngram_lm.train(docs.filter("not held_out"), scratch_path(spark, "language-model"))
    scored = ngram_lm.with_scores(docs, model).withColumn("train_tokens", F.lit(model.n_tokens).cast("long"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: strict matches counted by kind, and all spans."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    found = private_data.find_private_data(docs, private_data.train(docs))
    counts = [private_data.count_kind("base", k).alias(f"n_{k}") for k in private_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(private_data.span_list("base"), 256).alias("base_sha256"),
                        private_data.span_list("private").alias("spans"))


def token_counts(spark: SparkSession, tables_dir: str, limit: int = 4096) -> DataFrame:
    """Length of every document in bytes and tokens, and whether it exceeds a context of ``limit`` tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        counted = piece_counts.with_token_counts(load(spark, tables_dir, "documents"), f.read())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def whitened_embeddings(spark: SparkSession, tables_dir: str, components: int = 4) -> DataFrame:
    """Every embedding on the leading whitened components, one row for each."""
    vectors = load(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors, "embedding", components)
    values = whitening.with_whitened(vectors, "embedding", model).select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
    shares = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return values.select("vec_id", (F.col("i") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                         "whitened", F.get(shares, F.col("i")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
