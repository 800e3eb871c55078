"""Small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.sources.inputs import create_local_df

_SYLLABLES = ("ka", "lo", "mi", "nu", "ré", "sta", "the", "ön", "vi", "zu", "ing", "er")


def generate_text(
    rng: Random, num_words: int, syllables: Iterable[str] = _SYLLABLES
) -> str:
    """Generate ``num_words`` space-separated words from random syllables."""
    syllables = list(syllables)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words)


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "x",
    "Tabs\tand\r\nbreaks,  double  blanks and a trailing one ",
    "It's 12½ o'clock: 你好 😀 \u0085\0 <|endoftext|>!",
    "a" * 5001,
    generate_text(Random(1), 40_000),
)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return create_local_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns whose names collide with the columns an operator creates."""
    return df.withColumns(dict.fromkeys(column_names, F.lit("in the way")))


def components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component."""
    component_by_node = {node: {node} for node in node_ids}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}
