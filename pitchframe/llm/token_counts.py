"""Exact token counts of whole documents."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.batches import make_batch_udf, whole_text
from pitchframe.llm.byte_pairs import BytePairModel


def count_tokens(
    docs: DataFrame, model: BytePairModel, limit: int = 512, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to every row, without a shuffle.

    Tokens are the symbols left after applying BPE merges in rank order (see ``byte_pairs``). No BOS
    or EOS token is added, each special token in a text counts as one, and texts are not truncated.
    Null or empty text has 0 bytes and 0 tokens. Duplicate rows are kept, and empty input gives
    empty output. Existing columns with these names are overwritten, and all others are preserved.

    Each pre-token is split wherever no merge joins two adjacent bytes, and each fragment takes one
    pass over its symbols per merge rank it contains. Only long, varied runs with no split point
    are slow: up to 20 seconds for 400,000 letters.
    """

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(model.count(texts))

    text = whole_text(text_col)
    counts = {
        "n_bytes": F.octet_length(text).cast("bigint"),
        "n_tokens": make_batch_udf(count_batch_tokens, "bigint")(text),
    }
    return docs.withColumns(counts).withColumn("over_limit", F.col("n_tokens") > limit)
