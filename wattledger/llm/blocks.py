"""Store documents in size-bounded blocks, for operators that make several passes over the text.

The blocks are stored as a Parquet table bucketed by block id. Side inputs from the rest of the corpus are shuffled to
each block, so the text itself is never shuffled. Blocks follow input splits, not content, so hot keys cannot cause skew.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattledger.llm.corpus import pack_columns, id_sort_key
from wattledger.session import new_scratch_path

BLOCK_BYTES_CONF = "spark.wattledger.blockBytes"
DEFAULT_BLOCK_BYTES = 8 << 20
# Target input file bytes per bucket. Each bucket is processed by a single task.
BUCKET_BYTES = 64 << 20
# Added to each row's text size, so that empty texts also count toward the block size.
_ROW_OVERHEAD_BYTES = 64
# Minimum text bytes per shuffled row. Below this, the per-row overhead outweighs the payload.
_MESSAGE_BYTES = 256


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents partitioned into ``count`` blocks of about ``size`` bytes each.

    ``rows`` has ``block``, a unique ``serial``, the id's sort key ``rank``, ``text`` and ``carried`` (pass-through columns).
    """

    rows: DataFrame
    count: int
    size: int

    @property
    def fanout(self) -> int:
        """Maximum number of rows to split a block's shuffle output into before per-row overhead dominates."""
        return self.size // _MESSAGE_BYTES

    def visit(
        self,
        func: Callable[..., dict],
        columns: str,
        side_input: DataFrame | None = None,
        carried: bool = False,
    ) -> DataFrame:
        """Apply ``func`` to each block's rows in input order, along with the block's ``side_input`` rows if given.

        ``func`` returns a dict with one array per field in the DDL schema ``columns``, or an empty dict for no rows.
        If ``carried`` is set, it must return one row per document, and the pass-through columns are appended.
        """
        result_schema = StructType.fromDDL(columns)
        schema = (
            StructType([*result_schema, self.rows.schema["carried"]])
            if carried
            else result_schema
        )
        arrow_schema = to_arrow_schema(result_schema)

        def process_block(block: pa.Table, *side_tables: pa.Table) -> pa.Table:
            block = block.sort_by("serial")
            arrays = func(block, *side_tables)
            result = (
                pa.table(arrays, arrow_schema) if arrays else arrow_schema.empty_table()
            )
            return (
                result.append_column("carried", block["carried"]) if carried else result
            )

        grouped = (self.rows if carried else self.rows.drop("carried")).groupBy("block")
        if side_input is None:
            return grouped.applyInArrow(lambda block: process_block(block), schema)
        return grouped.cogroup(side_input.groupBy("block")).applyInArrow(
            lambda block, side: process_block(block, side), schema
        )


def partition_into_blocks(
    docs: DataFrame, block_bytes: int | None = None
) -> DocumentBlocks:
    """Write the documents to shared scratch space, in blocks of at most ``block_bytes`` of text plus one document.

    The size defaults to the session's ``BLOCK_BYTES_CONF`` value. A Python worker needs about 30 times that in memory.
    """
    spark = docs.sparkSession
    block_bytes = block_bytes or int(
        spark.conf.get(BLOCK_BYTES_CONF, str(DEFAULT_BLOCK_BYTES))
    )

    def assign_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_serial, total_bytes = None, 0
        for batch in batches:
            first_serial = (
                batch["serial"][0].as_py() if first_serial is None else first_serial
            )
            sizes = (
                pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
                + _ROW_OVERHEAD_BYTES
            )
            # Cap each row's size at one block, so block ids stay within this partition's range of serials.
            sizes = np.minimum(sizes, block_bytes)
            end_offsets = total_bytes + np.cumsum(sizes)
            total_bytes = end_offsets[-1]
            yield batch.append_column(
                "block", pa.array(first_serial + (end_offsets - sizes) // block_bytes)
            )

    df = pack_columns(docs, rank=id_sort_key(), serial=monotonically_increasing_id())
    df = df.mapInArrow(
        assign_block_ids, StructType(list(df.schema)).add("block", "long")
    )
    writer = df.write.bucketBy(estimate_num_buckets(docs), "block")
    # Bucketing requires a catalog table. The resolved plan retains the bucket spec, so the table can then be dropped.
    table_name = f"text_blocks_{uuid.uuid4().hex}"
    writer.saveAsTable(
        table_name,
        "parquet",
        path=new_scratch_path(spark, "blocks"),
        compression="zstd",
    )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return DocumentBlocks(
        bucketed_df, bucketed_df.select("block").distinct().count(), block_bytes
    )


def estimate_num_buckets(docs: DataFrame) -> int:
    """Estimate the bucket count from the input size, using the number of shuffle partitions as the minimum.

    Sizes come from Spark's plan statistics, so no data is scanned. Sources of unknown size are ignored.
    """
    sql_conf = docs.sparkSession._jsparkSession.sessionState().conf()
    sources = docs._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    ]
    known_bytes = sum(size for size in sizes if size < sql_conf.defaultSizeInBytes())
    return min(
        max(sql_conf.numShufflePartitions(), known_bytes // BUCKET_BYTES),
        sql_conf.bucketingMaxBuckets(),
    )
