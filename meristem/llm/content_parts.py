"""Typed content parts of a chat message, and a visitor that flattens them for the chat template."""

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT = "text"
IMAGE = "image"
AUDIO = "audio"
DOCUMENT = "document"

# All part types share this schema. Fields that do not apply to a type are null.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

# Every control tag starts with "<" followed by one of these names. Escaping inserts a backslash
# after the "<", even if backslashes are already there, so that it is reversible.
_AFTER_BRACKET = rf"(?=\\*+/?(?:turn|{IMAGE}|{AUDIO}|{DOCUMENT}))"
_ESCAPED = re.compile(r"<\\" + _AFTER_BRACKET.replace("*+", "*"))


def to_text_parts(text: Column) -> Column:
    """Wrap a plain-text message in an array containing a single text part."""
    values = {"type": F.lit(TEXT), "text": text}
    fields = (
        values.get(name, F.lit(None)).cast(dtype).alias(name)
        for name, dtype in PART_FIELDS.items()
    )
    return F.array(F.struct(*fields))


def escape(text: Column) -> Column:
    """Escape control tags, leaving all other text unchanged."""
    return F.regexp_replace(text, "<" + _AFTER_BRACKET, r"<\\")


def unescape(text: str) -> str:
    """Reverse :func:`escape` to recover the original text."""
    return _ESCAPED.sub("<", text)


def make_flat_part(
    part_type: str, text: Column, uri: Column, n_tokens: Column
) -> Column:
    """Build a visitor's output struct: the part's type, template text and attachment metadata."""
    return F.struct(
        F.lit(part_type).alias("type"),
        text.alias("text"),
        uri.cast("string").alias("uri"),
        n_tokens.cast("long").alias("n_tokens"),
    )


class PartVisitor(ABC):
    """Builds a single expression that converts any part to a :func:`make_flat_part` struct."""

    def visit(self, part: Column) -> Column:
        """Dispatch on part type. Unknown types are documents if they have a ``uri``, else text."""
        return (
            F.when(part["type"] == TEXT, self.visit_text(part))
            .when(part["type"] == IMAGE, self.visit_image(part))
            .when(part["type"] == AUDIO, self.visit_audio(part))
            .when(
                (part["type"] == DOCUMENT) | part["uri"].isNotNull(),
                self.visit_document(part),
            )
            .otherwise(self.visit_text(part))
        )

    @abstractmethod
    def visit_text(self, part: Column) -> Column:
        """Flatten a text part, which has ``text``."""

    @abstractmethod
    def visit_image(self, part: Column) -> Column:
        """Flatten an image part, which has ``uri``, and ``width`` and ``height`` in pixels."""

    @abstractmethod
    def visit_audio(self, part: Column) -> Column:
        """Flatten an audio part, which has ``uri`` and ``seconds``."""

    @abstractmethod
    def visit_document(self, part: Column) -> Column:
        """Flatten a document part, which has ``uri`` and ``pages``."""


@dataclass(frozen=True)
class PlaceholderVisitor(PartVisitor):
    """Escapes text and replaces each attachment with a placeholder such as ``<image/>``.

    The fields determine how many tokens a model expands a placeholder into. The count is always
    at least one, even for an attachment of unknown size.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 1_024

    def visit_text(self, part: Column) -> Column:
        escaped = escape(F.coalesce(part["text"], F.lit("")))
        return make_flat_part(TEXT, escaped, F.lit(None), F.lit(None))

    def visit_image(self, part: Column) -> Column:
        patch_cols, patch_rows = (
            F.ceil(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return self._placeholder(IMAGE, part, patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        return self._placeholder(
            AUDIO, part, F.ceil(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return self._placeholder(
            DOCUMENT, part, part["pages"].cast("long") * self.tokens_per_page
        )

    @staticmethod
    def _placeholder(part_type: str, part: Column, n_tokens: Column) -> Column:
        return make_flat_part(
            part_type,
            F.lit(f"<{part_type}/>"),
            part["uri"],
            F.greatest(n_tokens, F.lit(1)),
        )
