"""From raw documents to training samples: each stage is written as Parquet and read again by the next.

    spark-submit corpus_pipeline.py TABLES OUTPUT

reads ``TABLES/documents.parquet`` and ``TABLES/labels.parquet`` and writes the samples to ``OUTPUT``.
"""

from __future__ import annotations

import os
import sys

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import jaccard_join, mixing, segmentation, substrings, toxicity
from paddock.llm.store import free_name, written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on the labelled ones does not call toxic."""
    model = toxicity.train_on(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = toxicity.score(docs, "text", model, "toxicity")
    return scored.where(F.col(scored.columns[-1]) < 0.5).select(*docs.columns)


def with_row_key(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a key of its own for every row, the same in each scan; keys sort by doc_id, null last.

    Rows of files are told apart by file and place. Others are numbered and written, as a repeated scan
    could number them differently.
    """
    order = [F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("doc_id")]
    try:
        place = docs.metadataColumn("_metadata")
        return docs.select("*", F.struct(*order, F.xxhash64(place["file_path"]).alias("file"),
                                         place["row_index"].alias("row")).alias(name))
    except AnalysisException:
        return written(docs.select("*", F.struct(*order, F.monotonically_increasing_id().alias("row")).alias(name)), "row-keys")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, of least id, of each group linked by 80 % common five-word shingles; ids can repeat or be null."""
    key = free_name(docs, "row_key")
    keyed = with_row_key(docs, key)
    groups = jaccard_join.link_similar(keyed, key, "text", n=5, percent=80)
    copies = groups.where(F.col(key) != F.col("component_id")).select(key)
    return keyed.join(copies, key, "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that occur elsewhere; those left without words go."""
    cut = substrings.remove_repeats(docs, "text", window=50)
    n_words, n_removed, kept_text = map(F.col, cut.columns[len(docs.columns):])
    text = F.when(n_removed > 0, kept_text).otherwise(F.col("text"))
    return (cut.where((n_removed == 0) | (n_removed < n_words)).withColumn("text", text)
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their shares of the words."""
    mixed = mixing.copies(docs, F.col("doc_id"), mixing.word_count(F.col("text")), F.col("source"))
    copies = F.col(mixed.columns[-1])
    each = F.explode(F.sequence(F.lit(1), copies)).alias(free_name(docs, "copy"))
    return mixed.where(copies > 0).select(*docs.columns, each).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Segmentations into vocabulary pieces: two for each copy of a document, all of them distinct."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = docs.groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
    return segmentation.sample_segmentations(counted, "doc_id", "text", model, k=F.col("copies") * 2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
