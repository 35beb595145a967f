"""Pipeline that converts raw documents into packed training sequences.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes a session, the previous stage's output, and the data directory. All but the last
preserve the ``documents`` schema. Each output is checkpointed to Parquet, so executor loss
recomputes at most part of one stage, and an interrupted run can be resumed.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from meristem.llm import language_id, mixing, near_duplicates, packing, quality
from meristem.llm.encoding import resolve_tokenizer_path
from meristem.llm.queries import BYTE_TOKENIZER, END_ID, weights_in_turn
from meristem.sources import folders
from meristem.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop texts it cannot identify.

    Null texts and texts without letters are dropped, as are all rows if none is labelled. A null
    ``lang`` is filled in. Duplicate rows and extra columns are preserved.
    """
    return language_id.drop_unidentified(
        docs, language_id.train_language_classifier(docs)
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outside their language's perplexity range.

    Null and empty texts count as short. Duplicate rows are kept or dropped together, and all
    columns are preserved.
    """
    return quality.drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest ID.

    Identical rows collapse to one. Texts without words are never clustered and are kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents, each up to three times, to match the target source weights.

    A null source is assigned its weight last. Texts without words are never sampled.
    """
    mix_plan = mixing.plan_mix(docs, weights_in_turn(docs), whole_documents=True)
    return mixing.apply_mix(docs, mix_plan)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return padded sequences of 2,048 token IDs.

    A null or empty text encodes to just the end token. The tokenizer is read from TOKENIZER_DIR.
    """
    chunks = packing.tokenize_and_split(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), END_ID
    )
    return packing.assemble_sequences(packing.pack_pieces(chunks))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the stored sequences.

    Stages already complete in ``output_dir`` are skipped. If ``output_dir`` is not set, results
    are written to the shared scratch directory and kept for the lifetime of the Spark application.
    """
    output_dir = output_dir or folders.scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{output_dir}/{name}"
        if not folders.is_write_complete(spark, path):
            folders.write_atomically(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="gets one Parquet table for each stage")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    sequences = run(spark, args.data_dir, args.output_dir)
    print(f"{sequences.count():,} sequences are in {args.output_dir}/{STAGES[-1][0]}")


if __name__ == "__main__":
    main()
