"""Synthetic text generators and DataFrame helpers for the corpus tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mixwell.sources.tables import create_small_df
from tests.helpers import collect_records

SYLLABLES = {
    "en": "th er an ing ed ou wh st ly he".split(),
    "de": "sch ein ung keit ü ver pf tz ach ö".split(),
    "fr": "eau é ment que oi ç elle è aux ier".split(),
    "ru": "ов ст ни ка ль пр ен то жи ы".split(),
}

# Column names that the operators use internally, plus names that require quoting.
CONFLICTING_COLUMNS = (
    "row document fingerprint leader leads count key node spans passages score lang_pred "
    "token_ids position start item_id words toxic weight _salt a.b"
).split()

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "one"),
    (9005, "İstanbul ΟΔΟΣ ß 日本語 😀 a\u00a0b \x00 \x1c end"),
    (9006, "the same row twice"),
    (9006, "the same row twice"),
    (9007, "one id with one text"),
    (9007, "and that id with quite another"),
    (None, "a row without an id"),
    (None, None),
]


def words(rng: random.Random, count: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def prose(rng: random.Random, count: int, lang: str = "en") -> str:
    return " ".join(words(rng, count, lang))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str, parts: int = 3
) -> DataFrame:
    columns = [field.split()[0] for field in schema.split(", ")]
    return create_small_df(
        spark, [dict(zip(columns, row)) for row in rows], schema
    ).repartition(parts)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = (
        lit(name).alias(name) for name in CONFLICTING_COLUMNS if name not in df.columns
    )
    return df.select("*", *extra_cols)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame that also includes every column in CONFLICTING_COLUMNS."""
    return with_conflicting_columns(table(spark, rows, "doc_id bigint, text string"))


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sort_rows(tuple(row.values()) for row in collect_records(df))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
