"""Builders for small test corpora. All texts are synthetic."""

import json
from collections.abc import Iterable
from functools import cache
from importlib import resources
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_dataframe

# Synthetic edge cases for the tokenizers and splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "a",
    "\x00",
    "nul \x00 inside\x00",
    "it's they'll I'M o'clock 'S  ''s",
    "two  spaces   and\n\nlines \n trailing  ",
    "no\u00a0break \u00a0 \u2003em \u3000wide \u0085next \u1680x \x1c\x1d \x1funit \u200bzero \u180emark",
    "e\u0301 \u0301loose İstanbul ΟΔΟΣ ǅ ß ﬁ a.\u0301",
    "12 345 ½ ² ٣ 3.14, a.b,c;d:e!f?g ... ?! ^",
    "<|endoftext|> x<|endoftext|>y <|endoftext| <|startoftext|>  <|endoftext|>\n\n<|endoftext|>",
    "汉字と かな 한글 🙂👩‍👩‍👧 \U0010ffff \ufffd",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa ----------------- abababababab",
]

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "label",
    "size",
    "set",
    "group",
    "count",
    "key",
    "position",
    "part",
    "host",
    "route",
    "_slice",
)


@cache
def _build_vocabulary(letters: str, size: int) -> list[str]:
    rng = Random(letters)
    return ["".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(size)]


def generate_words(
    seed: int, words: int, letters: str = "abcdefghijklmnop", vocabulary: int = 3_000
) -> list[str]:
    """Sample words uniformly from a vocabulary that is built from ``letters`` and independent of ``seed``."""
    return Random(seed).choices(_build_vocabulary(letters, vocabulary), k=words)


def text_of(seed: int, words: int, **options) -> str:
    return " ".join(generate_words(seed, words, **options))


def with_clashes(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_clashes(make_dataframe(spark, "doc_id long, text string", rows))


def labels(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return make_dataframe(spark, "doc_id long, label int", rows)


def to_string_array(texts: Iterable[str | None]) -> pa.Array:
    return pa.array([text or "" for text in texts], pa.string())


def update_json_fields(json_text: str, **fields) -> str:
    return json.dumps(json.loads(json_text) | fields)


def run_library_sql(dataset_dir: Path, query_name: str, table_name: str) -> pa.Table:
    query = (resources.files("lapledger.llm") / "sql" / f"{query_name}.sql").read_text(
        "utf-8"
    )
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW {table_name} AS FROM '{dataset_dir / table_name}.parquet'"
        )
        return conn.sql(query).to_arrow_table()
