"""Format conversations with typed content parts as training text with a loss mask.

Each turn consists of a ``<turn ROLE>`` header line, newline-separated parts, and ``</turn>``:

    <turn user>
    What is this?
    <image/></turn>
    <turn assistant>
    A heron.</turn>
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import unquote_plus

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meristem.llm.content_parts import TEXT, PartVisitor, PlaceholderVisitor, unescape
from meristem.llm.tasks import map_batches, split_batches

_TURN_PATTERN = re.compile(r"<turn ([^>]*)>\n(.*?)</turn>\n", re.DOTALL)
_MAX_LONG = 2**63 - 1
_DIGESTS_PER_BATCH = 10_000
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
    " formatted_chars long, n_attachments long, attachment_tokens long"
)


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor = PlaceholderVisitor(),
    loss_roles: Sequence[str] = ("assistant",),
    segment_turns: int = 1_024,
    segment_chars: int = 2**20,
) -> DataFrame:
    """Format ``(conv_id, turn, role, parts)`` rows; see ``PART_FIELDS`` and ``to_text_parts``.

    Each output row has ``conv_id``, ``segment``, ``n_turns``, the ``formatted`` text, and two
    ordered arrays of spans, with ``start`` and ``length`` measured in code points. ``loss_spans``
    covers the text parts of the ``loss_roles``. ``attachments`` covers the placeholders, and
    includes their ``type``, ``uri`` and expanded ``n_tokens``.

    A conversation usually fits in one row. To keep rows small enough for a task, a new segment
    starts at each multiple of ``segment_turns``, and at the first turn after every
    ``segment_chars`` characters. Sort by ``segment`` to restore the order.

    Null roles, text and parts are treated as empty. Null turn numbers sort last, ties are broken
    by role and content, and duplicate rows are kept as separate turns. Rows with a null ``conv_id``
    form one conversation. Other columns are ignored, and empty input produces empty output.
    """
    turn_bucket = F.coalesce(F.expr(f"turn DIV {segment_turns:d}"), F.lit(_MAX_LONG))
    turn_window = Window.partitionBy("conv_id", "stretch").orderBy(
        F.asc_nulls_last("turn"), "formatted", "spans"
    )
    length = F.length("formatted")
    offset = (
        F.sum(length).over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
        - length
    )
    segments_df = (
        _format_turns(turns_df, visitor, loss_roles)
        .withColumn("stretch", turn_bucket)
        .withColumn("before", offset)
        .groupBy(
            "conv_id", "stretch", F.expr(f"before DIV {segment_chars:d}").alias("part")
        )
        .agg(
            F.sort_array(
                F.collect_list(F.struct("before", "formatted", "spans"))
            ).alias("turns")
        )
    )

    def shift_spans(turn: Column) -> Column:
        shift = turn["before"] - F.col("turns")[0]["before"]
        return F.transform(
            turn["spans"], lambda s: s.withField("start", s["start"] + shift)
        )

    spans = F.flatten(F.transform("turns", shift_spans))
    loss_spans = F.filter(spans, lambda span: span["in_loss"])
    attachments = F.filter(spans, lambda span: span["type"] != TEXT)
    return segments_df.select(
        "conv_id",
        F.struct("stretch", "part").alias("segment"),
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join("turns.formatted", "").alias("formatted"),
        _select_struct_fields(loss_spans, "start", "length").alias("loss_spans"),
        _select_struct_fields(
            attachments, "type", "uri", "n_tokens", "start", "length"
        ).alias("attachments"),
    )


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse formatted text into a ``(role, unescaped content)`` pair per turn."""
    return (
        (unquote_plus(role), unescape(content))
        for role, content in _TURN_PATTERN.findall(formatted)
    )


def digest_conversations(formatted_df: DataFrame) -> DataFrame:
    """Compute one row of digests per conversation from :func:`format_conversations` output.

    ``turns_sha256`` covers each turn's role and content, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans. Partial SHA-256
    hashes cannot be merged, so a conversation's segments stream sequentially through one task.
    """

    def compute_digests(batches):
        segments = chain.from_iterable(
            batch.to_pylist() for batch in split_batches(batches, "formatted")
        )
        digests = (
            _digest_conversation(*group)
            for group in groupby(segments, itemgetter("conv_id"))
        )
        while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield {name: [row[name] for row in rows] for name in rows[0]}

    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return map_batches(sorted_df, compute_digests, _DIGEST_SCHEMA)


def _format_turns(
    turns_df: DataFrame, visitor: PartVisitor, loss_roles: Sequence[str]
) -> DataFrame:
    """Format each turn and compute the ``spans`` of its parts relative to the start of the turn."""
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    flattened_df = turns_df.select(
        "conv_id",
        F.col("turn").cast("long"),
        role.isin(*loss_roles).alias("is_learned"),
        F.concat(F.lit("<turn "), F.url_encode(role), F.lit(">\n")).alias("header"),
        F.coalesce(
            F.transform("parts", lambda part: visitor.visit(part)), F.array()
        ).alias("flat"),
    ).withColumn(
        "lengths", F.transform("flat.text", lambda text: F.length(text).cast("long"))
    )

    def build_span(part: Column, index: Column) -> Column:
        base_offset = (F.length("header") + index).cast("long")
        start = F.aggregate(
            F.slice("lengths", 1, index), base_offset, lambda acc, x: acc + x
        )
        return (
            part.dropFields("text")
            .withField("start", start)
            .withField("length", F.col("lengths")[index])
            .withField("in_loss", F.col("is_learned") & (part["type"] == TEXT))
        )

    text = F.concat("header", F.array_join("flat.text", "\n"), F.lit("</turn>\n"))
    spans = F.transform("flat", build_span)
    return flattened_df.select(
        "conv_id", "turn", text.alias("formatted"), spans.alias("spans")
    )


def _select_struct_fields(structs: Column, *names: str) -> Column:
    return F.transform(
        structs, lambda item: F.struct(*(item[name].alias(name) for name in names))
    )


def _digest_conversation(conv_id: int | None, segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_attachments = attachment_tokens = 0
    for segment in segments:
        text = segment["formatted"]
        for role, content in parse_turns(text):
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        for span in segment["loss_spans"]:
            loss_text = unescape(text[span["start"] : span["start"] + span["length"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        formatted_chars += len(text)
        n_attachments += len(segment["attachments"])
        attachment_tokens += sum(
            attachment["n_tokens"] for attachment in segment["attachments"]
        )
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "n_attachments": n_attachments,
        "attachment_tokens": attachment_tokens,
    }
