"""Prepare stored documents for language-model training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; its
result is written as Parquet and read again as the next stage's documents.
Stages read nothing but their documents (``data_dir`` is there for stages
that need further tables).  Vocabulary files come from the folder named by
the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm import encoding, language, mixing, pii, simhash
from relata.llm.worker import small_batches
from relata.session import job_dir
from relata.sources.tables import read_back, read_table, write_table


def _wrapped(docs: DataFrame) -> DataFrame:
    """Each row as one column ``doc``, so columns added beside it never clash, and a key ``row`` of its content.

    Rows are told apart by all their columns: a reused id is no reason to
    lose a text.  Rows equal in every column share a key.
    """
    return docs.select(F.struct("*").alias("doc"), F.struct("doc_id", F.xxhash64("*").alias("hash")).alias("row"),
                       "text", "source")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any language; fill in ``lang`` where it is missing.

    The languages are learned from the documents that have ``lang``.  NULL
    and empty texts and texts without letters have no language; if no
    document has ``lang``, none is left.  Repeated rows stay.
    """
    small_batches(spark)
    model = language.train(docs, "text", "lang")
    found = _wrapped(docs).select("doc", language.identify(F.col("text"), model)["lang"].alias("found")) \
        .where(F.col("found") != language.UNKNOWN)
    return found.select(F.col("doc").withField("lang", F.coalesce("doc.lang", "found")).alias("doc")).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Of rows equal in every column one stays.  Texts without words, NULL among
    them, are near-duplicates of each other.  Groups are found on row keys;
    only repeated rows are compared as a whole.
    """
    small_batches(spark)
    keyed = _wrapped(docs)
    kept = simhash.near_duplicates(keyed, "row", shingle=3, max_distance=2) \
        .where(F.col("row") == F.col("component_id")).groupBy("row").agg((F.count("*") > 1).alias("repeated")).checkpoint()
    left = keyed.select("doc", "row").join(kept, "row")
    return left.where("not repeated").select("doc").union(
        left.where("repeated").dropDuplicates(["row"]).select("doc")).select("doc.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in every text by the name of its kind.  NULL texts stay NULL; every row stays."""
    small_batches(spark)
    return docs.withColumn("text", pii.mask(F.col("text"), pii.train())) \
        .withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and drop whole documents so that sources reach their weights.

    The document a source ends on is taken whole if at least half of it is
    due.  Texts without words follow their source's whole repetitions; a NULL
    source counts as a source.
    """
    keyed = _wrapped(docs)
    copies = mixing.mix(keyed, "row", weights=(1, 2, 3), max_epochs=3) \
        .groupBy("row").agg(F.max("copies").cast("int").alias("copies")).where("copies > 0")
    return keyed.select("doc", "row").join(copies, "row") \
        .select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, and the text they decode to.  NULL and empty texts have no ids."""
    small_batches(spark)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    lexicon = encoding.build_lexicon(docs, "text", vocabulary)
    return docs.select("doc_id", "lang", "source", encoding.encode(F.col("text"), vocabulary, lexicon).alias("ids")) \
        .withColumn("n_tokens", F.size("ids").cast("long")) \
        .withColumn("decoded", encoding.decode(F.col("ids"), vocabulary))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data masking", mask_personal_data),
    ("source mixing", mix_sources),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored ``documents`` and return the last one's result."""
    folder = job_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}.parquet"
        write_table(stage(spark, docs, data_dir), path)
        docs = read_back(spark, path)
    return docs
