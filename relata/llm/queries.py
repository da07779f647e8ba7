"""The corpus jobs over stored tables, one function of ``(spark, data_dir)`` each.

Each job applies one operator of this package to a whole table with its
production settings and reduces the result to comparable columns: counts,
digests and span lists.  Vocabulary files come from the folder named by the
environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm import (encoding, language, line_quality, mixing, pii, secret_scan, simhash, token_counts, toxicity,
                        warc)
from relata.session import job_dir
from relata.sources.tables import read_table


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _all_joined(kinds: tuple[str, ...]) -> Column:
    """Base and added spans together, by start and then in the order of ``kinds``."""
    names = F.lit(list(kinds))
    ordered = F.sort_array(F.transform(F.concat("base", "added"), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(names, s["kind"]).alias("place"), s["end"].alias("end"),
        s["kind"].alias("kind"))))
    return _joined(ordered)


def _times(kind: str) -> Column:
    """How many base spans are of one kind."""
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the well-formed cases, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", pii.find(F.col("text"), pii.train()).alias("f")).select("doc_id", "f.*")
    counts = [_times(kind) for kind in pii.KINDS]
    return found.select("doc_id", *counts, _sha256(_joined(F.col("base"))).alias("base_sha256"),
                        _all_joined(pii.KINDS).alias("spans"), F.size("added").cast("long").alias("n_added"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to token ids and decode the ids again."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, data_dir, "documents")
    lexicon = encoding.build_lexicon(docs, "text", vocabulary)
    ids = docs.select("doc_id", encoding.encode(F.col("text"), vocabulary, lexicon).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      _sha256(F.concat_ws(" ", F.col("ids").cast("array<string>"))).alias("ids_sha256"),
                      _sha256(encoding.decode(F.col("ids"), vocabulary)).alias("decoded_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document; its source counts as its host."""
    return line_quality.quality(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash of every document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, max_distance=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents, sources weighing 1, 2, 3 in turn, with three epochs at most."""
    found = mixing.mix(read_table(spark, data_dir, "documents"), weights=(1, 2, 3), max_epochs=3)
    return found.select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       token_counts.token_count(F.col("text"), vocabulary).alias("n_tokens")) \
        .withColumn("over_limit", F.col("n_tokens") > 512)


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the fixed patterns, and all spans."""
    model = secret_scan.train(secret_scan.labelled_samples(spark))
    found = secret_scan.scan(read_table(spark, data_dir, "documents"), model)
    counts = [_times(kind) for kind in secret_scan.KINDS[:3]]
    return found.select("doc_id", *counts, _sha256(_joined(F.col("base"))).alias("base_sha256"),
                        _all_joined(secret_scan.KINDS).alias("spans"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives and describe each record read back."""
    archives = warc.write_archives(read_table(spark, data_dir, "pages"), job_dir(spark, "warc"))
    found = warc.records(warc.read_chunks(archives, with_data=False))
    return found.select(warc.page_key(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest",
                        "record_type", warc.page_key(F.col("refers_to")).alias("refers_to"))


def _held_out() -> Column:
    """Whether a document is kept from learning: its id has a CRC-32 of remainder 1 by 3."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train(docs.where(~_held_out()), "text", "lang")
    return docs.select("doc_id", _held_out().alias("held_out"), language.identify(F.col("text"), model).alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from two thirds of the labelled ones; toxic from a score of 0.7."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train(docs.where(~_held_out()), read_table(spark, data_dir, "labels"))
    return docs.select("doc_id", _held_out().alias("held_out"), toxicity.score(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
