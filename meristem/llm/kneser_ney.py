"""A byte-level n-gram model per language, with interpolated modified Kneser-Ney smoothing.

Smoothing follows Chen and Goodman (1998). Bytes need no vocabulary and also work for scripts
without spaces. Each n-gram is encoded as a single BIGINT: a leading 1 bit followed by its bytes.

The model is stored in additive form. An n-gram's weight is the log ratio of its probability to its
backoff probability, plus the log of its own backoff factor as a context. The log-probability of a
text is then the sum of the weights of its n-grams of all orders, with 0 for unknown n-grams.

Weights are stored in shards of sorted hash arrays and looked up by binary search. The most frequent
n-grams, which would be hot keys, are also broadcast as one array of bounded size. All others are
looked up in their shard. Weights are integers, so this split does not affect the results.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meristem.actions import configured, get_shuffle_partitions
from meristem.llm import tasks
from meristem.llm.arrays import (
    get_byte_buffer,
    factorize,
    hash_longs,
    to_list_array,
    lengths_to_offsets,
    sum_segments,
)
from meristem.llm.copies import (
    FULL_WEIGHT,
    compute_duplicate_weights,
    text_key,
    with_duplicate_weights,
)
from meristem.llm.rows import document_text
from meristem.operators.skew import broadcast_or_salted_join
from meristem.sources.folders import materialize, save, working_folder

# Start and end markers are bytes that never occur in UTF-8. Any byte except BEGIN can be predicted.
BEGIN, END = 0xFF, 0xFE
VOCAB_SIZE = 255
# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_UNITS_PER_NAT = 2**20
# A task merges its buffered counts above this size, and flushes them if over half as many remain.
_BUFFERED_COUNTS = 2**20
# Counts are bucketed on a log scale, in steps of about 6%, to select the frequent n-grams.
_LEVELS_PER_NAT = 16
# The duplicate-weighting shuffle files contain the texts and are not needed after counting.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class NgramModel(NamedTuple):
    """Materialized ``(shard, arrays)`` rows and a broadcast of the frequent n-grams' arrays."""

    order: int
    shards: DataFrame
    shard_count: int
    frequent: Broadcast


def language_key() -> Column:
    """Hash ``lang`` to a numeric key. Null is treated as its own language."""
    return F.xxhash64(F.col("lang").cast("string")).alias("language")


def train_ngram_model(
    documents: DataFrame,
    order: int = 5,
    min_count: int = 2,
    array_length: int = 2**19,
    copies: DataFrame | None = None,
) -> NgramModel:
    """Train the model from n-gram counts over the full ``text`` of each document, per ``lang``.

    N-grams seen fewer than ``min_count`` times are pruned and their probability mass goes to the
    shorter context, so a garbled text cannot predict itself. Null texts are treated as empty. Exact
    and near duplicates are all counted but share the weight of one text, to prevent memorization.
    Pass ``copies`` to reuse the result of :func:`compute_duplicate_weights`. ``array_length``
    limits the size of the broadcast array and the shards; the shard count grows as needed.
    """
    if not 1 <= order <= 7:
        raise ValueError("the order must be from 1 to 7")
    spark = documents.sparkSession
    copies = compute_duplicate_weights(documents) if copies is None else copies
    texts = with_duplicate_weights(
        documents.select(document_text(), language_key(), text_key()), copies
    )
    with configured(spark, _SHUFFLE_CLEANUP_CONF), working_folder(
        spark, "ngrams"
    ) as folder:
        counts = save(_compute_adjusted_counts(texts, order), f"{folder}/counts")
        ngrams = _interpolate_lower_orders(_apply_discounts(counts, min_count), order)
        entries = save(_compute_weights(ngrams), f"{folder}/weights")
        total, min_level = 0, np.inf
        for level, count in sorted(
            entries.groupBy("level").count().collect(), reverse=True
        ):
            total += count
            min_level = level if total <= array_length else min_level
        frequent = entries.where(F.col("level") >= min_level).drop("level").toArrow()
        shard_count = max(total // array_length + 1, get_shuffle_partitions(spark))
        shards = materialize(_pack_shards(entries, shard_count), "ngram-model")
    return NgramModel(
        order,
        shards,
        shard_count,
        spark.sparkContext.broadcast(_to_sorted_arrays(frequent)),
    )


def perplexities(
    documents: DataFrame, model: NgramModel, *passthrough_cols: Column | str
) -> DataFrame:
    """Return ``passthrough_cols``, the symbol count ``n_predicted`` and ``perplexity`` per row.

    The symbols are the text's bytes plus the end marker, so a null or empty text has one symbol.
    Perplexity is null for a ``lang`` that was not seen in training.
    """
    order, frequent = model.order, model.frequent
    score_udf = tasks.make_arrow_udf(
        documents.sparkSession,
        lambda texts, languages: _score_frequent_ngrams(
            texts, languages, order, frequent.value
        ),
        "weight long, rare_keys array<long>",
    )
    scored = documents.select(
        F.struct(*passthrough_cols).alias("carried"),
        (F.octet_length(document_text()) + 1).alias("n_predicted"),
        score_udf(document_text(), language_key()).alias("frequent"),
    )
    materialized = materialize(
        scored.withColumn("row_id", F.monotonically_increasing_id()), "weighed"
    )

    def lookup_rare_weights(arrays: tasks.Arrays, batch: pa.RecordBatch) -> dict:
        return {
            "row_id": batch["row_id"],
            "weight": _lookup_weights(arrays, batch["key"].to_numpy())[0],
        }

    requests = materialized.select(
        "row_id", F.explode("frequent.rare_keys").alias("key")
    )
    sharded_requests = requests.withColumn("shard", F.pmod("key", model.shard_count))
    responses = tasks.ask_shards(
        model.shards,
        model.shard_count,
        sharded_requests,
        lookup_rare_weights,
        "row_id long, weight long",
    )
    rare_weights = responses.groupBy("row_id").agg(F.sum("weight").alias("rare_weight"))
    weight = F.col("frequent.weight") + F.zeroifnull("rare_weight")
    perplexity = F.exp(-F.nullifzero(weight) / _UNITS_PER_NAT / F.col("n_predicted"))
    return materialized.join(rare_weights, "row_id", "left").select(
        "carried.*", "n_predicted", perplexity.alias("perplexity")
    )


def _compute_adjusted_counts(texts: DataFrame, order: int) -> DataFrame:
    """Count n-grams. Below the highest order, ``adjusted`` counts the distinct preceding bytes.

    Discounting needs integer counts, so each weighted count is rounded, with a minimum of 1.
    """
    top_order_counts = tasks.map_batches(
        texts,
        lambda batches: _count_partition_ngrams(batches, order),
        "language long, gram long, count long",
    )
    count, length = F.sum("count"), F.col("length")
    rounded_count = F.greatest(F.round(count / FULL_WEIGHT).cast("long"), F.lit(1))
    continuation_count = F.count_distinct(
        _ngram_suffix(F.least(length + 1, F.lit(order)))
    )
    return (
        top_order_counts.groupBy("language", "gram")
        .agg(rounded_count.alias("count"))
        .withColumn("length", F.explode(F.sequence(F.lit(1), F.lit(order))))
        .groupBy("language", "length", _ngram_suffix(length).alias("ending"))
        .agg(
            count.alias("count"),
            F.when(length == order, count)
            .otherwise(continuation_count)
            .alias("adjusted"),
        )
        .withColumnRenamed("ending", "gram")
    )


def _apply_discounts(counts: DataFrame, min_count: int) -> DataFrame:
    """Add each n-gram's discounted probability, ``share``, and its context's ``backoff`` factor."""
    adjusted = F.col("adjusted")
    count_of_counts = {k: F.count_if(adjusted == k) for k in (1, 2, 3, 4)}
    scale = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )
    discounts = []
    for k, fallback in enumerate(FALLBACK_DISCOUNTS, start=1):
        estimate = k - (k + 1) * scale * F.try_divide(
            count_of_counts[k + 1], count_of_counts[k]
        )
        discounts.append(
            F.when((estimate > 0) & (estimate < k), estimate).otherwise(fallback)
        )
    discounts_by_length = counts.groupBy("language", "length").agg(
        F.array(*discounts).alias("discounts")
    )

    # A context has at most 255 rows. Sum them in a fixed order to keep results deterministic.
    context_window = Window.partitionBy("language", "context").orderBy("gram")
    context_window = context_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    discount = F.get("discounts", F.least(adjusted, F.lit(3)).cast("int") - 1)
    meets_min_count = F.col("count") >= min_count
    return (
        broadcast_or_salted_join(counts, discounts_by_length, ["language", "length"])
        .withColumn("context", F.shiftright("gram", 8))
        .withColumn(
            "share",
            F.when(meets_min_count, adjusted - discount)
            / F.sum(adjusted).over(context_window),
        )
        .withColumn("backoff", 1 - F.sum("share").over(context_window))
        .where(meets_min_count)
    )


def _interpolate_lower_orders(ngrams: DataFrame, order: int) -> DataFrame:
    """Add ``lower``, the probability of an n-gram's last byte given a context one byte shorter."""
    ngrams = ngrams.withColumn("lower", F.lit(1 / VOCAB_SIZE))
    probability = F.col("share") + F.col("backoff") * F.col("lower")
    for length in range(2, order + 1):
        is_current_order = F.col("length") == length
        parent = F.when(is_current_order, _ngram_suffix(F.lit(length - 1))).otherwise(
            F.col("gram")
        )
        parent_prob = F.max(F.when(~is_current_order, probability)).over(
            Window.partitionBy("language", parent)
        )
        ngrams = ngrams.withColumn(
            "lower", F.when(is_current_order, parent_prob).otherwise(F.col("lower"))
        )
    return ngrams


def _compute_weights(ngrams: DataFrame) -> DataFrame:
    """Return ``(key, weight, level)`` rows, where ``level`` is the n-gram's log-count bucket.

    The empty context applies after every symbol except END, so its backoff factor is included in
    the weight of each of those symbols.
    """
    non_end_unigrams = F.array_remove(
        F.sequence(F.lit(256), F.lit(511)), 256 + END
    ).cast("array<long>")
    is_unigram = F.col("length") == 1
    contexts = F.when(is_unigram, non_end_unigrams).otherwise(F.array("context"))
    is_context = F.col("role") > 0
    backoff_prob = F.col("backoff") * F.col("lower")
    terms = (
        F.when(~is_context, F.log1p(F.col("share") / backoff_prob)),
        F.when(is_context & is_unigram, F.log(backoff_prob)),
        F.when(is_context & ~is_unigram, F.log("backoff")),
    )
    weight = sum(F.zeroifnull(F.max(term)) for term in terms)
    return (
        ngrams.select(
            "*",
            F.posexplode(F.concat(F.array("gram"), contexts)).alias("role", "entry"),
        )
        .groupBy(F.xxhash64("language", "entry").alias("key"))
        .agg(
            F.rint(weight * _UNITS_PER_NAT).cast("int").alias("weight"),
            F.floor(F.log(F.max("count")) * _LEVELS_PER_NAT).alias("level"),
        )
    )


def _pack_shards(entries: DataFrame, shard_count: int) -> DataFrame:
    def pack_partition(batches):
        for shard, shard_batches in tasks.runs(batches, "shard"):
            arrays = _to_sorted_arrays(pa.Table.from_batches(shard_batches))
            yield {"shard": [shard], "arrays": [tasks.pack_arrays(arrays)]}

    shard = F.pmod("key", shard_count).cast("int").alias("shard")
    partitioned = entries.select("key", "weight", shard).repartitionById(
        shard_count, "shard"
    )
    return tasks.map_batches(partitioned, pack_partition, "shard long, arrays binary")


def _ngram_suffix(length: Column) -> Column:
    """Return the n-gram formed by the last ``length`` bytes of ``gram``."""
    marker = F.call_function("shiftleft", F.lit(1).cast("long"), 8 * length)
    return F.col("gram") % marker + marker


def _extract_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's initial context, then the n-gram ending at each byte and at END.

    N-grams are yielded in chunks of bounded size, each with the offsets of all texts within it.
    """
    begin, end, separator = pa.array(
        [bytes([BEGIN] * order), bytes([END]), b""], "large_binary"
    )
    padded = pc.binary_join_element_wise(
        begin, texts.cast("large_binary"), end, separator
    )
    data, offsets = get_byte_buffer(padded)
    byte_windows = np.ndarray(len(data), ">u8", np.pad(data, (0, 7)), strides=1)
    is_valid_start = np.ones(len(data), bool)
    is_valid_start[offsets[1:, None] - np.arange(1, order)] = False
    offsets = offsets - (order - 1) * np.arange(len(offsets))
    for start in range(0, len(data), tasks.SUB_BATCH_BYTES):
        chunk = slice(start, start + tasks.SUB_BATCH_BYTES)
        ngrams = (byte_windows[chunk] >> (64 - 8 * order) | 1 << 8 * order)[
            is_valid_start[chunk]
        ]
        yield ngrams.view(np.int64), offsets.clip(0, len(ngrams))
        offsets = offsets - len(ngrams)


def _group_by_language(languages: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    distinct, codes = factorize(languages)
    for code, language in enumerate(distinct.to_pylist()):
        yield language, np.flatnonzero(codes == code)


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[dict]:
    """Pre-aggregate weighted n-gram counts within a partition to reduce the shuffle size."""
    buffered: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

    def get_buffer_size() -> int:
        return sum(len(ngrams) for parts in buffered.values() for ngrams, _ in parts)

    def merge_counts() -> None:
        for parts in buffered.values():
            parts[:] = [_sum_by_ngram(*map(np.concatenate, zip(*parts)))]

    def flush() -> Iterator[dict]:
        while buffered:
            language, [(ngrams, counts)] = buffered.popitem()
            yield {
                "language": np.full(len(ngrams), language),
                "gram": ngrams,
                "count": counts,
            }

    for sub_batch in tasks.split_batches(batches):
        for language, rows in _group_by_language(sub_batch["language"]):
            text_weights = sub_batch["share"].to_numpy()[rows].astype(np.float64)
            for chunk, offsets in _extract_ngrams(sub_batch["text"].take(rows), order):
                ngrams, counts = _sum_by_ngram(
                    chunk, text_weights.repeat(np.diff(offsets))
                )
                is_predicted = ngrams % 256 != BEGIN
                buffered.setdefault(language, []).append(
                    (ngrams[is_predicted], counts[is_predicted])
                )
        if get_buffer_size() > _BUFFERED_COUNTS:
            merge_counts()
            if 2 * get_buffer_size() > _BUFFERED_COUNTS:
                yield from flush()
    merge_counts()
    yield from flush()


def _sum_by_ngram(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distinct, codes = factorize(ngrams)
    return distinct.to_numpy(), np.bincount(codes, counts).astype(np.int64)


def _score_frequent_ngrams(
    texts: pa.Array, languages: pa.Array, order: int, frequent: tasks.Arrays
) -> dict:
    """Return the total weight of each text's frequent n-grams and the keys of its other n-grams."""
    weights = np.zeros(len(texts), np.int64)
    rare_key_lists = []
    row_indices = []
    for language, rows in _group_by_language(languages):
        chunks = _extract_ngrams(texts.take(rows), order)
        weight_sums, rare_counts, rare_keys = zip(
            *(_score_chunk(*chunk, language, order, frequent) for chunk in chunks)
        )
        weights[rows] = sum(weight_sums)
        rare_key_lists.append(
            to_list_array(
                np.concatenate(rare_keys), lengths_to_offsets(sum(rare_counts))
            )
        )
        row_indices.append(rows)
    input_order = np.argsort(np.concatenate(row_indices))
    return {
        "weight": weights,
        "rare_keys": pa.concat_arrays(rare_key_lists).take(input_order),
    }


def _score_chunk(
    ngrams: np.ndarray,
    offsets: np.ndarray,
    language: int,
    order: int,
    frequent: tasks.Arrays,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's weight, rare n-gram count and rare keys. Lookups are deduplicated."""
    distinct, codes = factorize(ngrams)
    markers = 1 << 8 * np.arange(1, order + 1)
    suffixes, suffix_codes = factorize(
        (distinct.to_numpy()[:, None] & markers - 1 | markers).ravel()
    )
    keys = hash_longs(language, suffixes.to_numpy())
    suffix_codes = suffix_codes.reshape(-1, order)
    weights, is_found = _lookup_weights(frequent, keys)
    # Every text starts with this n-gram. It is longer than any context, so no shard contains it.
    is_found |= suffixes.to_numpy() == int.from_bytes(
        bytes([1] + [BEGIN] * order), "big"
    )

    positions = np.flatnonzero((~is_found[suffix_codes].all(axis=1)).take(codes))
    candidate_codes = suffix_codes[codes[positions]]
    is_rare = ~is_found[candidate_codes]
    rare_counts = sum_segments(is_rare.sum(axis=1), np.searchsorted(positions, offsets))
    weight_sums = sum_segments(weights[suffix_codes].sum(axis=1).take(codes), offsets)
    return weight_sums, rare_counts, keys[candidate_codes[is_rare]]


def _to_sorted_arrays(entries: pa.Table) -> tasks.Arrays:
    sorted_entries = entries.sort_by("key")
    return {
        "keys": sorted_entries["key"].to_numpy(),
        "weights": sorted_entries["weight"].to_numpy(),
    }


def _lookup_weights(
    arrays: tasks.Arrays, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's weight (0 if missing) and a mask of the keys that were found."""
    if not len(arrays["keys"]):
        return np.zeros_like(keys), np.zeros(len(keys), bool)
    indices = np.searchsorted(arrays["keys"][:-1], keys)
    is_found = arrays["keys"][indices] == keys
    return np.where(is_found, arrays["weights"][indices], 0), is_found
