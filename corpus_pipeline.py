"""From raw documents to token ids: the stages that prepare a training corpus, in their order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.llm import line_dedup, quality, sentencepiece_codec, shingle_join, source_mix
from thermograph.session import new_work_dir


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    return quality.keep_good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Remove lines that repeat an earlier line, and documents of which nothing else is left."""
    return line_dedup.remove_repeated_lines(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return shingle_join.drop_similar_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Put the documents into an order in which every source has its share at any point."""
    return source_mix.mix(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Turn every text into token ids, with its place in the mix: ``mix_file``, then ``mix_row``.

    The mix is the row order of the files it was written to, by name. Readers take files in another
    order, so the place becomes a column, by which the result can be sorted.
    """
    place = F.struct("doc_id", F.col("_metadata.file_name").alias("mix_file"), F.col("_metadata.row_index").alias("mix_row"))
    encoded = sentencepiece_codec.encode(docs.select(place.alias("doc_id"), "text"))
    return encoded.select("doc_id.doc_id", "n_tokens", "token_ids", "doc_id.mix_file", "doc_id.mix_row")


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("SentencePiece encoding", encode_documents),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
