"""Ordered replay of a command log, one independent entity at a time.

Some commands depend on what earlier commands left behind (set-if-absent, conditional
moves, list positions, renames), so their effect is a fold in ``seq`` order. The log is
hash-partitioned on the entity, sorted by (entity, seq) inside each partition (an external
sort that spills), and streamed through a small state machine in Arrow batches. Only the
current entity's state is held in memory; no group is collected, and every entity's
commands are read once. Entities are spread over all tasks; one entity's commands are
necessarily folded in order by one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Protocol

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_FLUSH_ROWS = 8192


class Machine(Protocol):
    def step(self, cmd: dict) -> Iterable[dict]: ...

    def finish(self) -> Iterable[dict]: ...


def replay(commands: DataFrame, entity: list[str], make: Callable[[tuple], Machine],
           out_schema: StructType, order: str = "seq") -> DataFrame:
    """Fold each entity's commands in ``order`` through ``make(entity_key)``.

    ``step`` and ``finish`` return output rows as dicts matching ``out_schema``.
    """
    # Ship this package's code with the task, so executors need not have it installed.
    cloudpickle.register_pickle_by_value(sys.modules["clickledger"])
    arrow_schema = to_arrow_schema(out_schema)
    names = out_schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, machine, out = None, None, []
        for batch in batches:
            for cmd in batch.to_pylist():
                key = tuple(cmd[c] for c in entity)
                if key != current:
                    if machine is not None:
                        out.extend(machine.finish())
                    current, machine = key, make(key)
                out.extend(machine.step(cmd))
                if len(out) >= _FLUSH_ROWS:
                    yield _batch(out, names, arrow_schema)
                    out = []
        if machine is not None:
            out.extend(machine.finish())
        if out:
            yield _batch(out, names, arrow_schema)

    ordered = commands.repartition(*entity).sortWithinPartitions(*entity, order)
    return ordered.mapInArrow(run, out_schema)


def _batch(rows: list[dict], names: list[str], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{n: r.get(n) for n in names} for r in rows], schema=schema)
