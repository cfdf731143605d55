"""Running values per key that stay parallel when one key holds much of the data.

A window partitioned by key sends all of a key's rows through one task. ``running`` cuts each key's
rows into consecutive blocks instead and works in three steps:

1. reduce every block to one summary row;
2. run over each key's summaries to find what every block inherits from the others;
3. run over the rows of each block, starting from what it inherits.

The rows are shuffled once. Only step 2 sees a whole key, as one row per block. Summaries of keys
with few rows are hardly smaller than the rows, so ``if_busy`` gives blocks to the other keys alone.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.functions import clock
from millrace.operators.reuse import repartition_for_reuse

# A month of one key becomes 8,640 blocks.
TIME_BLOCK = timedelta(minutes=5)

# A key is busy from about this many rows, as judged from one row in so many.
HOT_KEY_ROW_THRESHOLD = 100_000
_SAMPLE_ONE_IN = 64
_MAX_HOT_KEYS = 5000


@dataclass(frozen=True)
class RunningAggregate:
    """One running value, as built by the functions below."""

    value: Column
    inclusive: bool
    accumulate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    pick_by_order: Callable[[Column, Column], Column] | None = None
    backwards: bool = False

    def summary(self, order: Sequence[str]) -> Column:
        """The aggregate that gives this fold's value over a whole block."""
        if self.pick_by_order is None:
            return self.accumulate(self.value)
        return self.pick_by_order(
            self.value, F.when(self.value.isNotNull(), F.struct(*order))
        )

    def frame(
        self, keys: Sequence[str], order: Sequence[str], inclusive: bool
    ) -> WindowSpec:
        """The rows of a key that this fold has passed when it reaches the current one."""
        window = Window.partitionBy(*keys).orderBy(
            *map(F.desc if self.backwards else F.asc, order)
        )
        return window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


def total(value: Column, inclusive: bool = True) -> RunningAggregate:
    """The sum so far, starting at 0. With ``inclusive`` off, the current row is left out."""
    return RunningAggregate(
        value,
        inclusive,
        F.sum,
        lambda own, rest: F.zeroifnull(own) + F.zeroifnull(rest),
    )


def sum_following(value: Column, inclusive: bool = True) -> RunningAggregate:
    """The sum still to come."""
    return replace(total(value, inclusive), backwards=True)


def running_count_if(condition: Column, inclusive: bool = True) -> RunningAggregate:
    """The number of rows so far that meet ``condition``."""
    return total(F.when(condition, 1), inclusive)


def highest(value: Column, inclusive: bool = True) -> RunningAggregate:
    """The greatest value so far."""
    return RunningAggregate(value, inclusive, F.max, F.greatest)


def min_following(value: Column, inclusive: bool = True) -> RunningAggregate:
    """The least value still to come."""
    return RunningAggregate(value, inclusive, F.min, F.least, backwards=True)


def latest(value: Column, inclusive: bool = True) -> RunningAggregate:
    """The most recent value that is not null."""
    return RunningAggregate(value, inclusive, _last_non_null, F.coalesce, F.max_by)


def next_non_null(value: Column, inclusive: bool = True) -> RunningAggregate:
    """The next value that is not null."""
    return RunningAggregate(
        value, inclusive, _last_non_null, F.coalesce, F.min_by, backwards=True
    )


def time_block(time: str = "msg_ts", length: timedelta = TIME_BLOCK) -> Column:
    """Blocks for rows that are ordered by column ``time`` first."""
    return clock.period_index(F.col(time), length)


def if_busy(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column
) -> Column | None:
    """``block`` for the keys with many rows and null for the others; none if no key has many.

    This runs a job, and it decides only how the work is divided. The rows to count are chosen by
    their ``order``, so the choice is made before any parsing that the keys need.
    """
    key = F.xxhash64(*keys)
    counts = rows.filter(F.xxhash64(*order) % _SAMPLE_ONE_IN == 0).groupBy(key).count()
    busy = counts.filter(F.col("count") * _SAMPLE_ONE_IN >= HOT_KEY_ROW_THRESHOLD).take(
        _MAX_HOT_KEYS + 1
    )
    if len(busy) > _MAX_HOT_KEYS:
        return block
    return F.when(key.isin([row[0] for row in busy]), block) if busy else None


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column | None,
    **folds: RunningAggregate,
) -> DataFrame:
    """Add one column per fold, computed over each key's rows in ``order``.

    No key may be null. ``block`` must never decrease along ``order``, or be null for all rows of a
    key that fits a task. Pass ``None`` if all keys do.
    """
    if block is None:
        within = keys
        inherited = dict.fromkeys(folds, F.lit(None))
    else:
        within = [*keys, "_block"]
        inherited = {name: F.col(f"_rest.{name}") for name in folds}
        placed = {
            "_block": F.struct(block.alias("number")),
            "_is_divided": block.isNotNull(),
        }
        rows = repartition_for_reuse(rows.withColumns(placed), within)
        rests = _compute_block_carry_over(
            rows.filter("_is_divided"), keys, order, folds
        )
        rows = rows.join(rests, within, "left")

    columns = {}
    for name, fold in folds.items():
        own = fold.accumulate(fold.value).over(
            fold.frame(within, order, fold.inclusive)
        )
        columns[name] = fold.combine(own, inherited[name])
    return rows.withColumns(columns).drop("_block", "_is_divided", "_rest")


def _compute_block_carry_over(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    folds: dict[str, RunningAggregate],
) -> DataFrame:
    """Per block, a struct ``_rest`` with each fold's value over the blocks that it passes first."""
    summaries = rows.groupBy(*keys, "_block").agg(
        *(fold.summary(order).alias(name) for name, fold in folds.items())
    )
    rest = [
        fold.accumulate(F.col(name))
        .over(fold.frame(keys, ["_block"], inclusive=False))
        .alias(name)
        for name, fold in folds.items()
    ]
    return summaries.select(*keys, "_block", F.struct(*rest).alias("_rest"))


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)
