"""Incremental file loads: each run handles only files no committed run has seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakegate.sinks.tables import validate_load


def csv_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A file stream over CSV files with a header (quoted fields may span lines)."""
    reader = (
        spark.readStream.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(source)


def incremental_ingest(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Convert newly landed CSV files to Snappy Parquet in ``target``.

    The file source records which files were handed to a committed batch and the file sink
    commits each batch atomically, so reruns add nothing and a stopped run resumes exactly.
    """
    stream = csv_stream(spark, source, schema, max_files_per_trigger)
    writer = (
        stream.writeStream.format("parquet")
        .option("compression", "snappy")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def auto_copy(
    spark: SparkSession,
    table: str,
    source: str,
    n_columns: int,
    checkpoint: str,
    rejects: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Standing bulk load of new CSV files into a typed table, each file whole or not at all.

    Columns are taken by position and headers skipped. In every batch, rows are validated
    against the table (:func:`lakegate.sinks.tables.validate_load`); files with any bad row are
    recorded in ``rejects`` by full path with the reason, the rest are inserted. The table is partitioned by
    ``load_id`` (the batch id) and each batch overwrites only its own partition (a static
    partition insert), so a replayed batch after a crash leaves no duplicates.
    """
    fields = [T.StructField(f"c{i}", T.StringType()) for i in range(n_columns)]
    schema = T.StructType(fields + [T.StructField("_corrupt_record", T.StringType())])
    reader = (
        spark.readStream.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.csv(source).withColumn("file", F.col("_metadata.file_path"))

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        checked = validate_load(batch.sparkSession, batch, table).persist()
        try:
            bad_files = checked.where(F.col("bad_reason").isNotNull()).groupBy("file").agg(
                F.min("bad_reason").alias("reason"), F.count(F.lit(1)).alias("bad_rows")
            )
            (
                bad_files.withColumn("load_id", F.lit(batch_id).cast("bigint"))
                .coalesce(1)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("load_id")
                .parquet(rejects)
            )
            good = checked.join(bad_files.select("file"), "file", "left_anti").drop("file", "bad_reason")
            # A static partition spec replaces exactly this batch's partition, whatever the
            # session's overwrite mode, so a replayed batch cannot duplicate or erase rows.
            view = f"__auto_copy_{abs(hash((table, checkpoint)))}"
            good.createOrReplaceTempView(view)
            batch.sparkSession.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION (load_id = {int(batch_id)}) "
                f"SELECT {', '.join(f'`{c}`' for c in good.columns)} FROM {view}"
            )
            batch.sparkSession.catalog.dropTempView(view)
        finally:
            checked.unpersist()

    return (
        stream.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
