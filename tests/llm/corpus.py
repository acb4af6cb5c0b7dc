"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that the operators use for intermediate or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "payload",
    "key",
    "size",
    "Kept",
    "score",
    "row",
    "measured",
    "page",
    "cut",
    "draw",
    "_chunk",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(
    seed: int, num_words: int = 80, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate sentences of random words. Texts from different seeds have almost no phrases in common."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def make_documents_df(
    spark: SparkSession, records: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) tuples. Omitted trailing values are null."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, record, strict=False)) for record in records],
        DOCUMENT_SCHEMA,
    )
    extra_columns = (
        [f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS] if clashing else []
    )
    return spark.createDataFrame(table).selectExpr("*", *extra_columns)


LONG_TEXT = generate_text(1, 40_000)
EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, None),
    (3, " \t\r\n\x0b\x0c", "en", "a"),
    (4, "One", "en", None),
    (5, LONG_TEXT, "en", "b"),
    (6, generate_text(2), "en", "a"),
    (6, generate_text(2), "en", "a"),
    (7, generate_text(2), "en", "b"),
    (None, generate_text(3), "en", "b"),
    (-8, "Ünï cödé 😀 \x00 é İ x\n\nÜnï cödé 😀 \x00 é İ x\n", "xx", "ü"),
]
