"""Exact exponential moving averages (EMAs) over entire series.

An EMA is recursive and cannot be expressed as a window frame, so it is the only indicator that
runs in Python. Only the close prices are sent to the worker, one Arrow batch at a time. When a
series is split into blocks, each block is first reduced to a summary row. A prefix scan over the
summaries gives each block's initial state, and all blocks are then processed in parallel.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, row_number, when

from wickline.functions.recurrence import (
    EmaState,
    SegmentSummary,
    advance,
    extend_stretches,
    merge_segments,
)
from wickline.operators.series import BLOCK, Recurrence, Series

# Fields stored separately for each span, and fields that hold row counts.
_PER_SPAN_FIELDS = ("level", "decay")
_COUNT_FIELDS = ("observed", "missing", "leading")


@dataclass(frozen=True)
class ExponentialAverages(Recurrence):
    """Recurrence for ``Series.with_windows`` giving the EMA state of ``close`` after each row.

    If ``seed`` is provided and is non-null on the first row of a series, it is used as the initial
    state. It must be null on all other rows.
    """

    close: Column
    spans: tuple[int, ...]
    seed: Column | None = None

    @property
    def state_type(self) -> str:
        return self._struct_type(EmaState)

    @staticmethod
    def value(state: Column, span: int) -> Column:
        """Return the EMA from ``state``, or null until ``span`` closes have been observed."""
        return when(state["observed"] >= span, state[f"level_{span}"])

    def summarize(self, blocks: Series, name: str) -> DataFrame:
        return self._through_blocks(
            blocks, name, SegmentSummary, extend_stretches, self.seed
        )

    def follow(
        self, blocks: Series, name: str, summaries: DataFrame | None
    ) -> DataFrame:
        if summaries is None:
            return self._through_blocks(blocks, name, EmaState, advance, self.seed)
        seeded_blocks = blocks.with_block_values(
            self._openings(summaries, blocks.key, name)
        )
        seed = col("_opening") if self.seed is None else coalesce(self.seed, "_opening")
        return self._through_blocks(seeded_blocks, name, EmaState, advance, seed).drop(
            "_opening"
        )

    def _through_blocks(
        self,
        blocks: Series,
        name: str,
        state_cls: type,
        update_fn: Callable,
        seed: Column | None,
    ) -> DataFrame:
        """Add each row's ``state_cls`` result from ``update_fn``, carrying state across batches."""
        fields = self._fields(state_cls)

        @arrow_udf(self._struct_type(state_cls))
        def compute_states(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            results: dict[str, np.ndarray] = {}
            for closes, positions, *seeds in batches:
                is_start = positions.to_numpy() == 1
                prev_results = {} if is_start[0] else results
                is_start[0] = True
                starts = np.flatnonzero(is_start)
                initial = {
                    key: np.zeros(len(starts))
                    for keys in fields.values()
                    for key in keys
                }
                for seed_array in seeds:
                    for field, values in zip(
                        seed_array.type, seed_array.take(starts).flatten()
                    ):
                        initial[field.name][:] = values.fill_null(0).to_numpy()
                for key, values in prev_results.items():
                    initial[key][0] = values[-1]

                values = closes.to_numpy(zero_copy_only=False)
                for span, keys in fields.items():
                    updated = update_fn(
                        values, starts, state_cls(*map(initial.get, keys)), span
                    )
                    results |= zip(keys, updated)
                arrays = [
                    v.astype(np.int64) if key in _COUNT_FIELDS else v
                    for key, v in results.items()
                ]
                yield pa.StructArray.from_arrays(arrays, list(results))

        # Each row's result depends on the preceding rows. Marking the UDF as nondeterministic
        # prevents the optimizer from pushing filters below it or eliminating the sort.
        inputs = [self.close, "_position", *([] if seed is None else [seed])]
        return (
            blocks.frame.withColumn("_position", row_number().over(blocks.window))
            .sortWithinPartitions(*blocks.block_columns, *blocks.order)
            .withColumn(name, compute_states.asNondeterministic()(*inputs))
            .drop("_position")
        )

    def _openings(self, summaries: DataFrame, key: str, name: str) -> DataFrame:
        """Compute each block's initial state, ``_opening``, from the preceding block summaries."""
        summary_fields = self._fields(SegmentSummary)
        state_fields = self._fields(EmaState)

        def scan_summaries(blocks: pa.Table) -> pa.Table:
            blocks = blocks.sort_by(BLOCK)
            initial_states = [{} for _ in range(len(blocks))]
            for span, keys in summary_fields.items():
                acc = SegmentSummary(
                    level=0.0, observed=0, missing=0, first=0.0, leading=0, decay=1.0
                )
                for state, summary in zip(initial_states, blocks[name].to_pylist()):
                    state |= zip(
                        state_fields[span], (np.asarray(v).item() for v in acc)
                    )
                    acc = merge_segments(
                        acc, SegmentSummary(*map(summary.get, keys)), span
                    )
            state_array = pa.array(initial_states, blocks["_opening"].type)
            return blocks.select([key, BLOCK]).append_column("_opening", state_array)

        template_df = summaries.withColumn("_opening", lit(None).cast(self.state_type))
        return template_df.groupBy(key).applyInArrow(
            scan_summaries, template_df.drop(name).schema
        )

    def _fields(self, state_cls: type) -> dict[int, list[str]]:
        """Map each span to the names of the struct fields that store its ``state_cls`` tuple."""
        return {
            span: [
                f"{field}_{span}" if field in _PER_SPAN_FIELDS else field
                for field in state_cls._fields
            ]
            for span in self.spans
        }

    def _struct_type(self, state_cls: type) -> str:
        names = dict.fromkeys(
            name for names in self._fields(state_cls).values() for name in names
        )
        field_defs = (
            f"{name}: {'bigint' if name in _COUNT_FIELDS else 'double'}"
            for name in names
        )
        return f"struct<{', '.join(field_defs)}>"
