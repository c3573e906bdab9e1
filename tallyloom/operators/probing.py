"""A streaming cogroup in which only the build side of each key has to fit in memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.workspace import get_parallelism

ProbeHandler = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]

# Processing several Arrow batches per handler call amortises the fixed per-call cost over more probe rows.
_BATCHES_PER_PROBE = 8


def probe_groups(
    build_df: DataFrame,
    probe_df: DataFrame,
    key: str,
    make_handler: Callable[[pa.RecordBatch], ProbeHandler],
    schema: str | StructType,
) -> DataFrame:
    """Cogroup ``build_df`` and ``probe_df`` on the integer column ``key``.

    ``make_handler`` receives all build rows of a key, whose number the caller must bound, and returns a handler that
    maps one batch of probe rows to rows of ``schema``. Any number of probe rows can stream through it. Probe rows
    whose key has no build rows are dropped. Consecutive keys go to different partitions.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        expected_probe_slot, handler = None, None
        for slot, slot_batches in groupby(_split_by_slot(batches), itemgetter(0)):
            if slot % 2 == 0:
                expected_probe_slot = slot + 1
                handler = make_handler(
                    pa.concat_batches([batch for _, batch in slot_batches])
                )
            elif slot == expected_probe_slot:
                for probe_batches in batched(
                    (batch for _, batch in slot_batches), _BATCHES_PER_PROBE
                ):
                    yield from handler(pa.concat_batches(probe_batches))

    # Sorting by slot places a key's build rows (even slot) immediately before its probe rows (odd slot).
    slot = F.col(key).cast("bigint") * 2
    combined_df = build_df.withColumn("_slot", slot).unionByName(
        probe_df.withColumn("_slot", slot + 1), allowMissingColumns=True
    )
    n_partitions = get_parallelism(build_df.sparkSession)
    partitioned_df = combined_df.repartitionById(
        n_partitions, F.pmod(key, F.lit(n_partitions)).cast("int")
    )
    return partitioned_df.sortWithinPartitions("_slot").mapInArrow(
        process_partition, schema
    )


def _split_by_slot(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        slots = batch["_slot"].to_numpy()
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(slots)) + 1, len(slots)]
        ):
            yield slots[start], batch.slice(start, end - start)
