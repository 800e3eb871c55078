"""Stateful scans that window functions cannot express, as each step depends on the previous result.

The sequence is split into the blocks defined in ``running``. Each block is summarized as a
*transition*: a mapping from any initial state to the resulting state. Composing transitions gives
the actual initial state of each block, so all blocks can then replay their steps in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType

from pitchframe.operators.running import BLOCK_COL, MEMBERS_COL, SECTION_COL, section_of


class StepRule(Protocol):
    """State transition logic for a sequence of steps."""

    start: Any
    transition_type: str
    result_type: str

    def summarize(self, steps: np.ndarray) -> dict:
        """Reduce a block's steps to a single transition."""

    def compose(self, first: dict, second: dict) -> dict:
        """Combine the transitions of two adjacent segments."""

    def advance(self, state: Any, transition: dict) -> Any:
        """Apply ``transition`` to ``state`` and return the new state."""

    def replay(self, state: Any, steps: np.ndarray) -> np.ndarray:
        """Return the result at each step of a block, starting from ``state``."""


def replay_blocks(
    blocks: DataFrame,
    keys: Sequence[str],
    steps: Column,
    rule: StepRule,
    output_col: str,
) -> DataFrame:
    """Explode packed ``blocks`` to one row per member, with the ``rule`` result in ``output_col``.

    ``steps`` has one element per member, in the same order. If the elements are structs, ``rule``
    receives one array per field.
    """
    block_keys = [*keys, BLOCK_COL]
    transitions = blocks.select(
        *block_keys, _summarize(rule, steps).alias("transition")
    )
    return (
        blocks.join(
            _compute_prefix_transitions(transitions, keys, rule), block_keys, "left"
        )
        .withColumn(output_col, _replay(rule, F.col("lead_in"), steps))
        .select(*block_keys, F.inline_outer(F.arrays_zip(MEMBERS_COL, output_col)))
        .select(*block_keys, f"{MEMBERS_COL}.*", output_col)
    )


def _summarize(rule: StepRule, steps: Column) -> Column:
    return_type = DataType.fromDDL(rule.transition_type)

    @F.arrow_udf(return_type)
    def summarize_udf(blocks: pa.Array) -> pa.Array:
        return pa.array(
            [rule.summarize(block) for block in _to_numpy_views(blocks)],
            to_arrow_type(return_type),
        )

    return summarize_udf(steps)


def _replay(rule: StepRule, prefix_transitions: Column, steps: Column) -> Column:
    return_type = ArrayType(DataType.fromDDL(rule.result_type))

    @F.arrow_udf(return_type)
    def replay_udf(prefixes: pa.Array, blocks: pa.Array) -> pa.Array:
        results = []
        for transitions, block in zip(
            prefixes.to_pylist(), _to_numpy_views(blocks), strict=True
        ):
            state = rule.start
            for transition in transitions:
                state = rule.advance(state, transition)
            results.append(rule.replay(state, block))
        return pa.array(results, to_arrow_type(return_type))

    return replay_udf(prefix_transitions, steps)


def _to_numpy_views(lists: pa.ListArray) -> Sequence:
    """Return each list as a NumPy view of the batch, or as one view per field for structs."""
    if not pa.types.is_struct(lists.type.value_type):
        return lists.to_numpy(zero_copy_only=False)
    fields = dict(
        zip(lists.type.value_type.names, map(np.asarray, lists.values.flatten()))
    )
    bounds = pairwise(lists.offsets.to_pylist())
    return [
        {name: field[start:end] for name, field in fields.items()}
        for start, end in bounds
    ]


def _compute_prefix_transitions(
    transitions: DataFrame, keys: Sequence[str], rule: StepRule
) -> DataFrame:
    """Compute the transitions preceding each block: earlier sections, then earlier blocks."""
    section_keys = [*keys, SECTION_COL]
    blocks = _scan_transitions(
        transitions.withColumn(SECTION_COL, section_of(BLOCK_COL)),
        section_keys,
        BLOCK_COL,
        rule,
    )
    section_transitions = blocks.groupBy(*section_keys).agg(
        F.max_by("through", BLOCK_COL).alias("transition")
    )
    sections = _scan_transitions(section_transitions, keys, SECTION_COL, rule).select(
        *section_keys, F.col("before").alias("earlier_sections")
    )
    prefix = F.array_compact(F.array("earlier_sections", "before"))
    return blocks.join(sections, section_keys).select(
        *keys, BLOCK_COL, prefix.alias("lead_in")
    )


def _scan_transitions(
    transitions: DataFrame, keys: Sequence[str], order_col: str, rule: StepRule
) -> DataFrame:
    """Compute exclusive (``before``) and inclusive (``through``) scans per key, batch by batch."""
    sort_cols = [*keys, order_col]
    transition_type = DataType.fromDDL(rule.transition_type)
    schema = (
        transitions.select(*sort_cols)
        .schema.add("before", transition_type)
        .add("through", transition_type)
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = acc = None
        for batch in batches:
            exclusive, inclusive = [], []
            row_keys = zip(*(batch[column].to_pylist() for column in keys), strict=True)
            for key, transition in zip(
                row_keys, batch["transition"].to_pylist(), strict=True
            ):
                is_same_key = key == current_key
                exclusive.append(acc if is_same_key else None)
                acc = rule.compose(acc, transition) if is_same_key else transition
                inclusive.append(acc)
                current_key = key
            composed = [
                pa.array(values, to_arrow_type(transition_type))
                for values in (exclusive, inclusive)
            ]
            yield pa.record_batch(
                [*batch.select(sort_cols).columns, *composed], names=schema.names
            )

    sorted_df = transitions.repartition(*keys).sortWithinPartitions(*sort_cols)
    return sorted_df.mapInArrow(scan_partition, schema)
