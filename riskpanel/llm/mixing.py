"""Sample a corpus so that its token distribution matches target marginals for several attributes at once.

Documents are aggregated into cells, one per combination of the target columns (source, language, topic, etc.).
Iterative proportional fitting (raking) then adjusts the cell weights to each margin in turn until they converge, and
each document is sampled with the weight of its cell. Uses only built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from riskpanel.llm.documents import DOC_ID
from riskpanel.llm.staging import Materializer, scratch_tables, materialize
from riskpanel.operators.skew import lookup_join

TOKENS = "tokens"

# (cells, name, amount, level) -> cells with a column `name` holding the sum of `amount` grouped by `level`.
LevelTotalFn = Callable[[DataFrame, str, Column, str], DataFrame]

_SWEEPS_PER_JOB = 8
# Up to this many cells are raked in a single partition, which avoids a shuffle between steps.
_CELLS_PER_TASK = 100_000
# Cap the weights, which would otherwise diverge for a level with too few tokens to reach its target.
_MAX_WEIGHT = 1e9
_DRAW_BITS = 53


@dataclass(frozen=True)
class MarginalTarget:
    """Target distribution of tokens over the levels (distinct values) of a column.

    Shares are proportional to ``weights``, and unlisted levels get weight 0. Without weights, they are proportional to
    each level's current token count raised to ``exponent``: 1 preserves the distribution and 0 makes it uniform.
    """

    column: str
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if any(weight < 0 for weight in (self.weights or {}).values()):
            raise ValueError(f"the weights of {self.column} must not be negative")

    def weight(self, level: Column, tokens: Column) -> Column:
        """Return the unnormalized weight of a level, given its current token count."""
        if self.weights is None:
            return F.pow(tokens, self.exponent)
        weight_cases = (
            when(level.eqNullSafe(name), float(weight))
            for name, weight in self.weights.items()
        )
        return coalesce(*weight_cases, lit(0.0))


def sample_mixture(
    docs: DataFrame,
    margins: Sequence[MarginalTarget],
    share: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, the margin columns, ``tokens``, ``probability`` and ``kept`` for each row of ``docs``.

    In expectation, the kept rows contain ``share`` of the tokens and match every margin; see :func:`rake_probabilities`
    for infeasible targets. The random draw is a hash of the seed and the id, so it is independent of row order and
    partitioning, and rows with the same id (including null) get the same draw.

    Null is treated as a regular level. Null or negative token counts are treated as 0, and a cell with no tokens is
    sampled with probability ``share``. Empty input returns no rows.
    """
    cell = struct(
        *(col(margin.column).cast("string").alias(margin.column) for margin in margins)
    )
    tokens = greatest(col(TOKENS).cast("long"), lit(0))
    doc_cells = materialize(
        docs.select(DOC_ID, cell.alias("cell"), tokens.alias(TOKENS)), "document-cells"
    )
    cells = (
        doc_cells.groupBy("cell")
        .agg(F.sum(TOKENS).alias(TOKENS))
        .filter(col(TOKENS) > 0)
    )

    joined = lookup_join(
        doc_cells, rake_probabilities(cells, margins, share), ["cell"], DOC_ID, "left"
    )
    probability = coalesce("probability", lit(float(share)))
    draw = (
        shiftrightunsigned(xxhash64(lit(seed), DOC_ID), 64 - _DRAW_BITS) / 2**_DRAW_BITS
    )
    return joined.select(
        DOC_ID,
        "cell.*",
        TOKENS,
        probability.alias("probability"),
        (draw < probability).alias("kept"),
    )


def rake_probabilities(
    cells: DataFrame,
    margins: Sequence[MarginalTarget],
    share: float,
    tolerance: float = 1e-4,
    max_sweeps: int = 200,
) -> DataFrame:
    """Compute the sampling ``probability`` of each ``cell``, a struct of levels with a positive ``tokens`` count.

    Sampling is without replacement, so probabilities are capped at 1 and other cells in the same levels compensate.
    Raking stops when every margin is within the relative ``tolerance`` or no probability changes by more than that. In
    the latter case the targets conflict with each other or with the available tokens, and later margins take
    precedence over earlier ones.
    """
    if not margins or not 0 < share <= 1:
        raise ValueError("mixing needs a margin and a share above 0 and at most 1")
    with scratch_tables(cells.sparkSession, "raking") as store:
        cells = store(cells)
        is_small = cells.count() <= _CELLS_PER_TASK
        with_total = (
            _with_total_by_window if is_small else partial(_with_total_by_join, store)
        )
        state = store(
            _with_target_totals(
                cells.coalesce(1) if is_small else cells, margins, share, with_total
            )
        )
        for _ in range(0, max_sweeps, _SWEEPS_PER_JOB):
            state = store(
                _run_raking_sweeps(
                    state.coalesce(1) if is_small else state, len(margins), with_total
                )
            )
            if (
                state.agg(least(F.max("gap"), F.max("movement"))).first()[0] or 0
            ) <= tolerance:
                break
        return materialize(
            state.select("cell", _capped_probability().alias("probability")),
            "cell-probabilities",
        )


def _with_target_totals(
    cells: DataFrame,
    margins: Sequence[MarginalTarget],
    share: float,
    with_total: LevelTotalFn,
) -> DataFrame:
    """For each margin ``i``, add the cell's ``level_<i>`` and that level's target token count, ``target_<i>``.

    Levels are wrapped in a struct to make the join key null-safe.
    """
    weights, weight_sums = [], []
    for i, margin in enumerate(margins):
        level = col("cell")[margin.column]
        supply_col = f"supply_{i}"
        cells = with_total(
            cells.withColumn(f"level_{i}", struct(level)),
            supply_col,
            col(TOKENS),
            f"level_{i}",
        )
        weights.append(margin.weight(level, col(supply_col)))
        weight_sums.append(F.sum(weights[i] * col(TOKENS) / col(supply_col)))
    total_tokens, *weight_totals = cells.agg(F.sum(TOKENS), *weight_sums).first()
    scales = (share * total_tokens / total if total else 0.0 for total in weight_totals)
    targets = {f"target_{i}": weights[i] * scale for i, scale in enumerate(scales)}
    return cells.withColumns({**targets, "weight": lit(float(share))})


def _run_raking_sweeps(
    state: DataFrame, num_margins: int, with_total: LevelTotalFn
) -> DataFrame:
    """Run a batch of raking sweeps over all margins and add convergence metrics for each cell.

    ``movement`` is the absolute change in the cell's probability and ``gap`` is the largest relative error of its levels.
    """

    def with_expected_tokens(cells: DataFrame, i: int) -> DataFrame:
        return with_total(
            cells, "drawn", col(TOKENS) * _capped_probability(), f"level_{i}"
        )

    state = state.withColumns({"before": _capped_probability(), "gap": lit(0.0)})
    for i in [*range(num_margins)] * _SWEEPS_PER_JOB:
        factor = coalesce(try_divide(f"target_{i}", "drawn"), lit(0.0))
        state = with_expected_tokens(state, i).withColumn(
            "weight", least(col("weight") * factor, lit(_MAX_WEIGHT))
        )
    for i in range(num_margins):
        relative_error = F.abs(try_divide("drawn", f"target_{i}") - 1)
        state = with_expected_tokens(state, i).withColumn(
            "gap", greatest("gap", relative_error)
        )
    return state.withColumn("movement", F.abs(_capped_probability() - col("before")))


def _with_total_by_window(
    cells: DataFrame, name: str, amount: Column, level: str
) -> DataFrame:
    return cells.withColumn(name, F.sum(amount).over(Window.partitionBy(level)))


def _with_total_by_join(
    store: Materializer, cells: DataFrame, name: str, amount: Column, level: str
) -> DataFrame:
    """Add level totals using partial aggregation and a lookup join.

    This avoids skewed window partitions: one language may have a cell for each of millions of sources.
    """
    cells = store(cells.drop(name))
    return lookup_join(
        cells,
        store(cells.groupBy(level).agg(F.sum(amount).alias(name))),
        [level],
        "cell",
    )


def _capped_probability() -> Column:
    return least("weight", lit(1.0))
