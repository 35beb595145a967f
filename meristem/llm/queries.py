"""Queries that run each operator on a full table in a data folder and return a verifiable summary."""

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meristem.llm import chat, language_id, mixing, packing, search, token_files
from meristem.llm.content_parts import to_text_parts
from meristem.llm.encoding import resolve_tokenizer_path
from meristem.llm.near_duplicates import find_near_duplicates
from meristem.llm.quality import assess_quality
from meristem.llm.rows import document_text
from meristem.llm.sharding import shuffle_into_shards
from meristem.llm.token_counts import count_tokens
from meristem.sources.folders import scratch_folder
from meristem.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text measures, perplexity and whether it passes the quality rules."""
    return assess_quality(_read_documents(spark, data_dir, "lang")).drop("identity")


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    folder = output_dir or scratch_folder(spark, "token-files")
    tokenizer = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(
        _read_documents(spark, data_dir), folder, tokenizer, END_ID
    )
    stored = token_files.read_documents(spark, folder)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one in five from training by id hash."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", held_out
    )
    classifier = language_id.train_language_classifier(
        documents.where(~F.col("held_out"))
    )
    return language_id.identify_languages(documents.drop("lang"), classifier).drop(
        "text"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    tokenizer = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    pieces = packing.tokenize_and_split(
        _read_documents(spark, data_dir), tokenizer, END_ID
    )
    return packing.pack_pieces(pieces.drop("ids"))


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Find the top ``k`` other embeddings for each one whose id is a multiple of the stride."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantize(F.col("embedding")).alias("vector")
    )
    queries = vectors.where(F.col("vec_id") % query_stride == 0)
    return search.search_top_k(search.build_index(vectors), queries, k)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized mix and count the words sampled from each document across all epochs."""
    documents = _read_documents(spark, data_dir, "source")
    mix = mixing.plan_mix(documents, weights_in_turn(documents))
    draw_totals = mix.draws.groupBy("row_id").agg(
        F.sum("taken").alias("taken"),
        F.sort_array(F.collect_list("shard")).alias("shards"),
    )
    return mix.offered.join(draw_totals, "row_id", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
        "source",
        F.concat_ws(",", F.col("shards").cast("array<string>")).alias("shards"),
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, shard_count: int = 24
) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle with equal rows per shard."""
    text = document_text().cast("binary")
    return shuffle_into_shards(_read_documents(spark, data_dir), shard_count).select(
        "doc_id",
        (F.length(text).cast("long") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1_024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``limit`` tokens."""
    tokenizer = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return count_tokens(_read_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        F.octet_length(document_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations ``(conv_id, turn, role, text)`` and digest the read-back."""
    turns = conversations.withColumn("parts", to_text_parts(F.col("text")))
    return chat.digest_conversations(chat.format_conversations(turns))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 85% similarity of three-word shingles, and flag the ones to keep."""
    documents = _read_documents(spark, data_dir)
    return find_near_duplicates(documents, shingle_words=3, similarity=0.85).drop(
        "identity"
    )


def weights_in_turn(documents: DataFrame) -> dict[str | None, int]:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources in code point order, with null last."""
    sources = documents.select(F.col("source").cast("string")).distinct()
    names = [row.source for row in sources.limit(mixing.MAX_SOURCES + 1).collect()]
    return dict(zip(sorted(names, key=mixing.by_code_point), cycle(SOURCE_WEIGHTS)))


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )
