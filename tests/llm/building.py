"""Builders for small test corpora. All text is synthetic, including the malformed samples."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
)
SYLLABLES = {
    "en": "th ing wh ea ly sh ou er an".split(),
    "de": "sch ung keit ä ö pf ge er an".split(),
    "nl": "ij oe aa sch ui ge lijk er an".split(),
    "fr": "eau é ç oi ment que è er an".split(),
    "es": "ción ñ ue ll rr que ó er an".split(),
    "ko": "한 국 어 사 람 다".split(),
}
# Extra columns whose names collide with the operators' output and intermediate columns.
CLASHING_COLUMNS = (
    "row identity kept score lang_pred n_tokens shard slot size position lot node language"
    " component_id start length ids _copy _lot a.b"
).split()

deterministic_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
_TRICKY_PIECES = [
    *"ast1 \n\t\r'!,.é€²\x00\x1c\x85\xa0　́İΣ中\U0001f600",
    *(
        "  ",
        " the",
        "re",
        "ll",
        "ve",
        "ing",
        "<|",
        "<|endoftext|>",
        "<|endof",
        "-" * 40,
        "a" * 37,
    ),
]
tricky_texts = st.lists(
    st.lists(st.sampled_from(_TRICKY_PIECES) | st.text(max_size=2), max_size=30).map(
        "".join
    ),
    min_size=1,
    max_size=6,
)


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate ``num_words`` words of one to four random syllables each."""
    rng = random.Random(seed)
    syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, syllables))


def documents(spark: SparkSession, records: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from records of doc_id, text, and optionally lang and source."""
    defaults = {"lang": "en", "source": "web"}
    rows = [defaults | dict(zip(SCHEMA.names, record)) for record in records]
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CLASHING_COLUMNS``, plus one map column."""
    extra_columns = {name: F.lit("extra") for name in CLASHING_COLUMNS}
    return df.withColumns(
        extra_columns | {"tags": F.create_map(F.lit("key"), F.lit(1))}
    )


EDGE_CASE_RECORDS = [
    *((n, generate_text(n, 30 + 7 * n), "en", "web") for n in range(20)),
    *((20 + n, generate_text(n, 40 + 7 * n, "fr"), "fr", "books") for n in range(12)),
    (40, None, None, None),
    (41, "", "en", "web"),
    (42, " \t\n\v\f\r", "en", None),
    (43, "12 + 3 = ?", "fr", "books"),
    (44, generate_text(44, 60_000), "en", "Ünknown"),
    (45, "x" * 20_000, "en", "web"),
    (46, generate_text(46, 50), None, None),
    (47, "a\xa0b \U0001f600 <|endoftext|> \x00 don't\r\n#1\r\n#1\r\n\n\n", "en", ""),
    (-48, generate_text(3, 51).upper(), "en", "web"),
    *[(50, generate_text(50, 60), "en", "web")] * 3,
    (51, generate_text(51, 45), "en", "web"),
    (51, generate_text(52, 45), "en", "web"),
    (None, generate_text(53, 45), "en", "web"),
    (None, None, None, None),
]
