"""Running aggregates over arbitrarily long sequences.

A window partitioned by match would sort a match of unbounded length in a single task. Instead,
each sequence is split into blocks of consecutive positions, and blocks are grouped into sections.
Windows run within each block, then over the block totals in each section, then over the section
totals, and each block's prefix is merged into its rows (Blelloch, 1990, "Prefix Sums and Their
Applications"). The result is equivalent to one window over the whole sequence. Input rows are
shuffled once; all later shuffles move one row per block.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pitchframe.functions.numeric import all_of, indicator

# A block spans 4,096 positions and a section 262,144 blocks, so the only window that covers a
# whole sequence processes at most one row per billion positions.
BLOCK_BITS = 12
SECTION_BITS = 18

BLOCK_COL = "block"
SECTION_COL = "section"
MEMBERS_COL = "members"


class RunningAggregate(ABC):
    """A running aggregate whose partial states can be merged across adjacent row ranges."""

    def __init__(self, state: Column):
        self.state = state

    @abstractmethod
    def scan(self, state: Column, ordered: WindowSpec, frame: WindowSpec) -> Column:
        """Aggregate ``state`` over ``frame``, which is a prefix of the window ``ordered``."""

    @abstractmethod
    def merge(self, earlier: Column, later: Column) -> Column:
        """Merge the states of two adjacent row ranges, either of which may be empty."""

    def result(self, state: Column) -> Column:
        """Extract the output value from an aggregation state."""
        return state


class Total(RunningAggregate):
    """The running sum of a column, starting from 0."""

    def scan(self, state, ordered, frame):
        return F.sum(state).over(frame)

    def merge(self, earlier, later):
        return _zero_if_null(earlier) + _zero_if_null(later)


class LastNonNull(RunningAggregate):
    """The most recent non-null value of a column."""

    def scan(self, state, ordered, frame):
        return F.last(state, ignorenulls=True).over(frame)

    def merge(self, earlier, later):
        return F.coalesce(later, earlier)


class RunningMax(RunningAggregate):
    """The running maximum of a column."""

    def scan(self, state, ordered, frame):
        return F.max(state).over(frame)

    def merge(self, earlier, later):
        return F.greatest(earlier, later)


class CountSinceReset(RunningAggregate):
    """The running count of rows matching ``condition``, restarting at each ``reset`` row."""

    def __init__(self, condition: Column, reset: Column):
        super().__init__(self._state(indicator(condition), reset))

    @staticmethod
    def _state(count: Column, reset: Column) -> Column:
        return F.struct(count.alias("count"), reset.alias("reset"))

    def scan(self, state, ordered, frame):
        count_before = F.sum(state["count"]).over(_before(ordered))
        count_before_reset = F.max(F.when(state["reset"], count_before)).over(frame)
        count = F.sum(state["count"]).over(frame) - _zero_if_null(count_before_reset)
        return self._state(count, F.max(state["reset"]).over(frame))

    def merge(self, earlier, later):
        carryover_count = F.when(later["reset"], 0).otherwise(
            _zero_if_null(earlier["count"])
        )
        reset = F.greatest(earlier["reset"], later["reset"])
        return self._state(carryover_count + _zero_if_null(later["count"]), reset)

    def result(self, state):
        return state["count"]


class RunNumber(RunningAggregate):
    """A 1-based run number. A run continues while ``is_same_run(previous, row)`` is true.

    ``row`` is a struct of the columns that ``is_same_run`` reads.
    """

    def __init__(self, row: Column, is_same_run: Callable[[Column, Column], Column]):
        super().__init__(self._state(F.lit(1), row, row))
        self.continues = is_same_run

    @staticmethod
    def _state(run_count: Column, first_row: Column, last_row: Column) -> Column:
        return F.struct(
            run_count.alias("runs"), first_row.alias("first"), last_row.alias("last")
        )

    def _shared_runs(self, prev_row: Column, next_row: Column) -> Column:
        return indicator(
            prev_row.isNotNull()
            & next_row.isNotNull()
            & self.continues(prev_row, next_row)
        )

    def scan(self, state, ordered, frame):
        shared_runs = self._shared_runs(
            F.lag(state["last"]).over(ordered), state["first"]
        )
        return self._state(
            F.sum(state["runs"] - shared_runs).over(frame),
            F.first(state["first"]).over(frame),
            F.last(state["last"]).over(frame),
        )

    def merge(self, earlier, later):
        shared_runs = self._shared_runs(earlier["last"], later["first"])
        return self._state(
            _zero_if_null(earlier["runs"]) + _zero_if_null(later["runs"]) - shared_runs,
            F.coalesce(earlier["first"], later["first"]),
            F.coalesce(later["last"], earlier["last"]),
        )

    def result(self, state):
        return state["runs"]


def block_of(position: Column | str) -> Column:
    """Return the block index for an integer position."""
    return F.shiftright(position, BLOCK_BITS)


def section_of(block: Column | str) -> Column:
    """Return the section index for a block."""
    return F.shiftright(block, SECTION_BITS)


def pack_blocks(df: DataFrame, keys: Sequence[str], position_col: str) -> DataFrame:
    """Return one row per sequence and block, with its distinct rows collected into ``members``.

    Each block holds a bounded number of positions, and duplicates are dropped before the shuffle.
    """
    group_cols = [*keys, BLOCK_COL]
    member = F.struct(*(name for name in df.columns if name not in group_cols))
    # Filtering null keys explicitly lets every consumer of the blocks reuse the same shuffle;
    # otherwise joins would push the not-null predicate down into only some branches of the plan.
    return (
        df.withColumn(BLOCK_COL, block_of(position_col))
        .filter(all_of(F.col(name).isNotNull() for name in group_cols))
        .groupBy(*group_cols)
        .agg(F.collect_set(member).alias(MEMBERS_COL))
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    *,
    before: Mapping[str, RunningAggregate] | None = None,
    through: Mapping[str, RunningAggregate] | None = None,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate ``df`` and add a ``block`` column plus one column per running aggregate.

    ``keys`` identify a sequence. ``order_cols`` must uniquely identify a row within it and start
    with an integer position, which may have gaps. Aggregates in ``before`` cover only preceding
    rows; those in ``through`` also include the current row. ``lookup`` must have at most one row
    per sequence. It is left-joined to the blocks to avoid shuffling the rows by ``keys`` alone.
    """
    before, through = before or {}, through or {}
    aggregates = {**before, **through}
    group_cols = [*keys, BLOCK_COL]
    states = {name: agg.state for name, agg in aggregates.items()}

    def unpack_blocks(packed_df: DataFrame) -> DataFrame:
        return (
            packed_df.select("*", F.inline_outer(MEMBERS_COL))
            .drop(MEMBERS_COL)
            .withColumns(states)
        )

    blocks = pack_blocks(df, keys, order_cols[0])
    prefixes = with_block_prefixes(
        _compute_group_totals(
            unpack_blocks(blocks), group_cols, order_cols, aggregates
        ),
        keys,
        aggregates,
    )
    prefixes = prefixes.drop(*aggregates)
    if lookup is not None:
        prefixes = prefixes.join(lookup, list(keys), "left")

    ordered = Window.partitionBy(*group_cols).orderBy(*order_cols)
    block_scans = {
        name: agg.scan(
            F.col(name),
            ordered,
            (_before if name in before else _cumulative_window)(ordered),
        )
        for name, agg in aggregates.items()
    }
    results = {
        name: agg.result(agg.merge(F.col(_prefix_column_name(name)), F.col(name)))
        for name, agg in aggregates.items()
    }
    unpacked_df = unpack_blocks(blocks.join(prefixes, group_cols, "left"))
    return (
        unpacked_df.withColumns(block_scans)
        .withColumns(results)
        .drop(*map(_prefix_column_name, aggregates))
    )


def with_block_prefixes(
    block_totals: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add ``earlier_<name>``, the merged state of all preceding blocks, for each aggregate.

    ``block_totals`` has one row per sequence and block. Each column named in ``aggregates`` holds
    the state of that block alone.
    """
    group_cols = [*keys, SECTION_COL]
    blocks = block_totals.withColumn(SECTION_COL, section_of(BLOCK_COL)).repartition(
        *group_cols
    )
    sequence_window = Window.partitionBy(*keys).orderBy(SECTION_COL)
    section_window = Window.partitionBy(*group_cols).orderBy(BLOCK_COL)

    def scan_preceding(name: str, ordered: WindowSpec) -> Column:
        return aggregates[name].scan(F.col(name), ordered, _before(ordered))

    section_prefixes = _compute_group_totals(
        blocks, group_cols, [BLOCK_COL], aggregates
    ).select(
        *group_cols,
        *(
            scan_preceding(name, sequence_window).alias(f"outer_{name}")
            for name in aggregates
        ),
    )
    merged_prefixes = {
        _prefix_column_name(name): agg.merge(
            F.col(f"outer_{name}"), F.col(_prefix_column_name(name))
        )
        for name, agg in aggregates.items()
    }
    return (
        blocks.withColumns(
            {
                _prefix_column_name(name): scan_preceding(name, section_window)
                for name in aggregates
            }
        )
        .join(section_prefixes, group_cols, "left")
        .withColumns(merged_prefixes)
        .select(*block_totals.columns, *merged_prefixes)
    )


def _compute_group_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Return each group's total state, taken from the running state at its last row."""
    ordered = Window.partitionBy(*group_cols).orderBy(*order_cols)
    frame = _cumulative_window(ordered)
    states = (
        agg.scan(F.col(name), ordered, frame).alias(name)
        for name, agg in aggregates.items()
    )
    is_last = F.lead(order_cols[0]).over(ordered).isNull()
    return (
        df.select(*group_cols, *states, is_last.alias("is_last"))
        .filter("is_last")
        .drop("is_last")
    )


def _prefix_column_name(name: str) -> str:
    return f"earlier_{name}"


def _before(ordered: WindowSpec) -> WindowSpec:
    return ordered.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_window(ordered: WindowSpec) -> WindowSpec:
    return ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _zero_if_null(count: Column) -> Column:
    return F.coalesce(count, F.lit(0))
