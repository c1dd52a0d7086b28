"""Small test corpora. All texts in this module are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "  two  spaces   and a tab\t\r\nthen a line \n\n  indented ",
    "It's 12,345.6 o'clock; they'LL see: <|endoftext|> <|startoftext|>x <s> <unk> <0x41>",
    "no  break　  wide\u0085 next  line \x1c\x1f  \x00 nul",
    "ΟΔΟΣ İstanbul é ́a ﬁn 日本語のテキスト 😀👩‍👩‍👧 \U000e0100 ▁  ▁▁ block",
    " ".join(
        f"x{letter}. {letter},y{letter}..." for letter in map(chr, range(0xA1, 0x260))
    ),
    "a" * 5_000,
    " " * 700 + "x",
    "many words, " * 20_000,
]

_FRAGMENTS = [
    *" \n\t\r 　▁́aesT.,';{7é語😀\x00",
    "  ",
    "    ",
    "the",
    "ing",
    "'s",
    "<|endoftext|>",
]
edge_case_texts_strategy = strategies.lists(
    strategies.lists(strategies.sampled_from(_FRAGMENTS), max_size=30).map("".join)
    | strategies.text(max_size=20),
    max_size=6,
)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = TEXTS_SCHEMA
) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type).coalesce(3)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def random_words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def label_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node in `range(num_nodes)` with the smallest node id in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
