"""Stateful streaming transformations backed by Spark's state store."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    from_json,
    lit,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

SALT_BUCKETS = 64
# IDs that differ only in these low bits share a state entry, as each entry costs a Python call.
BLOCK_BITS = 8
MIN_SEQ = -(2**63)
CHANGE_COLUMNS = pd.Index(["old", "new"])


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, regardless of how late they arrive.

    To limit skew, a salted first pass spreads a hot row's duplicates across tasks and drops most.
    """
    salted_df = stream.withColumn("salt", spark_partition_id() % SALT_BUCKETS)
    return salted_df.dropDuplicates().drop("salt").dropDuplicates()


def track_row_changes(stream: DataFrame) -> DataFrame:
    """Emit the ``new`` row and any ``old`` row for each ``id`` whose max ``seq`` rises in a batch.

    IDs must not be null. Pre-shuffle deduplication reduces a hot ID to one row per Arrow batch.
    """

    def keep_latest_per_id(pdf_iter: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pdf_iter:
            yield pdf.sort_values("seq").drop_duplicates("id", keep="last")

    def update_state(
        block_key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest_by_id = (
            {key: (seq, row) for key, seq, row in zip(*state.get)}
            if state.exists
            else {}
        )
        previous_rows = {}
        for pdf in pdf_iter:
            for version in pdf["version"].tolist():
                key, seq, row = version.split(" ", 2)
                key, seq = int(key), int(seq)
                old_seq, old_row = latest_by_id.get(key, (None, None))
                if old_seq is None or old_seq < seq:
                    previous_rows.setdefault(key, old_row)
                    latest_by_id[key] = seq, row
        if previous_rows:
            state.update((list(latest_by_id), *map(list, zip(*latest_by_id.values()))))
            changes = [
                (old, latest_by_id[key][1]) for key, old in previous_rows.items()
            ]
            yield pd.DataFrame(
                np.array(changes, dtype=object), columns=CHANGE_COLUMNS, dtype=object
            )

    # Serialize to JSON so nested fields keep their nulls and long integers through pandas.
    serialized_df = stream.select(
        shiftright("id", BLOCK_BITS).alias("block"),
        "id",
        coalesce("seq", lit(MIN_SEQ)).alias("seq"),
        to_json(struct("*")).alias("row"),
    )
    # Pack into one column: Spark converts each column per block, which dominates for small blocks.
    version = concat_ws(" ", "id", "seq", "row").alias("version")
    blocks = (
        serialized_df.mapInPandas(keep_latest_per_id, serialized_df.schema)
        .select("block", version)
        .groupBy("block")
    )
    changes_df = blocks.applyInPandasWithState(
        update_state,
        outputStructType="old string, new string",
        stateStructType="ids array<long>, seqs array<long>, rows array<string>",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    return changes_df.withColumns(
        {name: from_json(name, stream.schema) for name in changes_df.columns}
    )
