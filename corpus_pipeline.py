"""Convert raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

    spark-submit --conf spark.checkpoint.dir=hdfs:///work corpus_pipeline.py DATA OUTPUT

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory. All stages but
the last preserve the input schema. Every stage handles null, empty and very long texts, duplicate
rows and empty input, as documented by the underlying operator.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.llm.byte_bpe import ByteBpe
from moodline.llm.decontamination import drop_contaminated
from moodline.llm.encoding import encode_documents
from moodline.llm.quality import keep_good_documents
from moodline.llm.secret_ledger import SecretLedger
from moodline.llm.simhash import drop_near_duplicates
from moodline.llm.tables import BPE_FILE, read_table, tokenizer_file
from moodline.session import build_session
from moodline.workspace import IterationMaterializer


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop null, short, repetitive or boilerplate-heavy texts."""
    return keep_good_documents(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a passage from the `benchmark` table. Keep null and empty texts."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No rows are dropped and null texts stay null."""
    return SecretLedger(spark).redact(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and a checksum of the decoded text. Null texts have no ids."""
    tokenizer = ByteBpe(tokenizer_file(BPE_FILE))
    return encode_documents(docs, tokenizer, round_trip=True).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("text_sha256"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the `documents` table, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    materializer = IterationMaterializer()
    for _, stage in STAGES:
        docs = materializer.materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into token ids."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    run(build_session("moodline-corpus"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
