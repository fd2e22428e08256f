"""Turn raw documents into packed training matrices.

Each stage takes what the one before it wrote and returns a table; all but the last return
the columns of ``documents``. ``run`` writes every stage's result to the session's shared folder.

Rows are told apart by id and text together, so rows without an id, and different texts under one id,
go through like any others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from chronotrack.llm.decontamination import benchmark_overlap
from chronotrack.llm.languages import fit_languages, held_out, label_languages
from chronotrack.llm.mixing import mix_sources
from chronotrack.llm.near_duplicates import near_duplicates
from chronotrack.llm.packing import pack_documents
from chronotrack.llm.tables import stored, unused_name
from chronotrack.llm.tokens import vocabulary
from chronotrack.session import load_table


def keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key of id and text in a column of its own, and that column's name."""
    key = unused_name(docs, "key")
    return docs.withColumn(key, F.xxhash64("doc_id", "text")), key


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any letter, which have no language; label the rest."""
    rows, key = keyed(docs)
    found = label_languages(rows, fit_languages(docs.where(~held_out())), id_col=key).where(
        "lang_pred is null or lang_pred <> 'und'")
    label = unused_name(rows, "label")
    labels = found.groupBy(F.col("doc_id").alias(key)).agg(F.min("lang_pred").alias(label))
    return rows.join(labels, key).withColumn("lang", F.coalesce(label, "lang")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    rows, key = keyed(docs)
    kept = near_duplicates(rows, id_col=key).where("kept").select(F.col("doc_id").alias(key))
    return rows.join(kept, key, "left_semi").dropDuplicates([key]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which at least one word in twenty lies in a benchmark passage."""
    rows, key = keyed(docs)
    found = benchmark_overlap(rows, load_table(spark, tables_dir, "benchmark"), id_col=key)
    return rows.join(found.where("contaminated").select(F.col("doc_id").alias(key)), key, "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take every document as often as the source weights ask for; repeats are repeated rows."""
    rows, key = keyed(docs)
    times = unused_name(rows, "times")
    copies = (mix_sources(rows, [1, 2, 3], id_col=key).where("copies > 0").groupBy(F.col("doc_id").alias(key))
              .agg(F.max("copies").alias(times)))
    return rows.join(copies, key).withColumn(times, F.explode(F.sequence(F.lit(1), times))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the documents and pack them into id matrices."""
    return pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [
    ("known languages", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again before the next stage."""
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
