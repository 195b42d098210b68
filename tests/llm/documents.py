"""Small document tables shared by the corpus tests. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

LONG_TEXT = "\n".join(
    " ".join(f"w{line}x{word}" for word in range(40)) for line in range(2000)
)

# Nulls in every column, blank and very long texts, a duplicate row, and an ID shared by two texts.
EDGE_CASE_ROWS = [
    (9001, None, "en", "web"),
    (9002, "", None, None),
    (9003, " \t\r\n\n", "en", "web"),
    (9004, LONG_TEXT, None, "books"),
    (9005, "said twice over", "en", "web"),
    (9005, "said twice over", "en", "web"),
    (9006, "one id for this text", "en", None),
    (9006, "and for that other one", "en", "web"),
    (None, "a text that has no id", "en", "web"),
    (None, None, None, None),
    (9007, "ÄÖ Straße İstanbul ΟΔΟΣ.Β 🙂 日本語 x\x00y", None, "web"),
    (-9008, "12 34 !!!", "en", ""),
]

# Names that collide with the operators' output or intermediate columns.
CLASHING_COLUMNS = (
    "doc hash hashes position key count rank score Score_2 lang_pred n_lines n_dropped keep words"
    " size rows copies copy target weight origin fingerprint cluster component_id label item_id"
    " item_ids secrets licenses votes is_toxic toxic row id vector norm a.b"
).split()


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = True
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])``, with optional name clashes."""
    records = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or None)
        for row in rows
    ]
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
    table = pa.table(
        [[row[i] for row in records] for i in range(5)], pa.schema(zip(COLUMNS, types))
    )
    docs = spark.createDataFrame(table)
    return with_clashing_columns(docs) if clashing else docs


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(c) for c in CLASHING_COLUMNS if c not in df.columns)
    )


def generate_text(
    rng: Random, n_words: int, syllables: str = "th er on an re he in ed nd ha"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def to_sorted_tuples(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
