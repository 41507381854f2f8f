"""Records of quoted CSV files whose fields hold line breaks, found by many tasks per file.

A line break ends a record only where the quotes before it in the file are even in number.  A task that reads from
the middle of a file cannot know that, so it numbers its lines for both cases.  The quotes of all parts before it
then tell which case holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelscope.session import run_dir, write_parquet

# ``line`` counts within the part of a file that begins at ``start``.  ``odd_before`` and ``odd``: whether the quotes
# before the line in its part, and in it, are odd in number.  ``opened``: the last lines, up to this one, with an even
# and with an odd number of quotes before them, which are the ones that begin a record in either case; -1 for none.
LINES = "path string, start long, text string, line long, odd_before boolean, odd boolean, opened array<long>"


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, line, quotes, opened = None, 0, 0, [-1, -1]
    for batch in batches:
        n = batch.num_rows
        changes = [pc.not_equal(c.slice(1), c.slice(0, max(n - 1, 0))) for c in batch.columns[:2]]
        cuts = [0, *(np.flatnonzero(pc.or_(*changes).to_numpy(zero_copy_only=False)) + 1), n]
        for first, end in zip(cuts, cuts[1:]):
            if first == end:
                continue
            rows = batch.slice(first, end - first)
            key = rows.column("path")[0].as_py(), rows.column("start")[0].as_py()
            if key != part:
                part, line, quotes, opened = key, 0, 0, [-1, -1]
            own = pc.count_substring(rows.column("text"), '"').to_numpy(zero_copy_only=False).astype(np.int64)
            before = quotes + np.cumsum(own) - own
            number = np.arange(line, line + len(own))
            last = [np.maximum.accumulate(np.where(before % 2 == odd, number, opened[odd])) for odd in (0, 1)]
            pairs = pa.ListArray.from_arrays(np.arange(0, 2 * len(own) + 1, 2, dtype=np.int32), np.column_stack(last).ravel())
            columns = [*rows.columns, pa.array(number), pa.array(before % 2 == 1), pa.array(own % 2 == 1), pairs]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "line", "odd_before", "odd", "opened"])
            line, quotes, opened = line + len(own), quotes + int(own.sum()), [int(each[-1]) for each in last]


def quoted_records(spark: SparkSession, path: str) -> DataFrame:
    """``record``, the text of every record of the CSV files under ``path`` but their headers, in no fixed order.

    Fields that hold quotes, commas or line breaks are quoted, and quotes in them doubled; the encoding is UTF-8.
    Records end with a line feed, or a carriage return before one.  Empty lines between records are left out.
    Raises ValueError naming a file whose quotes do not pair up.

    The lines are written once to the shared folder.  A record of one line, as most are, is read from there; only
    lines of longer records are shuffled, each record for itself.
    """
    source = spark.read.option("lineSep", "\n").text(path)
    where = F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start")
    work = run_dir(spark, "quoted-records")
    lines = write_parquet(source.select(*where, F.col("value").alias("text")).mapInArrow(_numbered, LINES), f"{work}/lines")

    in_order = Window.partitionBy("path").orderBy("start")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("path", "start").agg(F.sum(F.col("odd").cast("long")).alias("quotes"), F.max("opened").alias("opened"))
    # The numbers of lines only grow, so the greatest pair holds the last line of both cases.
    parts = parts.withColumn("inside", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
    opens = F.get("opened", F.col("inside").cast("int"))
    parts = parts.withColumn("open", F.last(F.when(opens >= 0, F.struct("start", opens.alias("line"))), True).over(before))
    parts = write_parquet(parts, f"{work}/parts")
    uneven = parts.groupBy("path").agg(F.sum("quotes").alias("quotes")).where("quotes % 2 = 1").select("path").first()
    if uneven:
        raise ValueError(f"{uneven['path']}: a quoted field does not end")

    known = lines.join(parts.select("path", "start", "inside", "open"), ["path", "start"])
    begins = F.col("odd_before").cast("long") == F.col("inside")
    number = F.get("opened", F.col("inside").cast("int"))
    known = known.withColumn("record", F.when(number >= 0, F.struct("start", number.alias("line"))).otherwise(F.col("open")))
    header = (F.col("record.start") == 0) & (F.col("record.line") == 0)
    known = known.where(~header)
    whole = known.where(begins & ~F.col("odd")).select(F.col("text").alias("record"))
    pieces = F.array_sort(F.collect_list(F.struct("start", "line", "text")))
    joined = (
        known.where(~begins | F.col("odd")).groupBy("path", "record").agg(pieces.alias("pieces"))
        .select(F.array_join("pieces.text", "\n").alias("record"))
    )
    return whole.unionByName(joined).select(F.regexp_replace("record", r"\r\z", "").alias("record")).where("record <> ''")
