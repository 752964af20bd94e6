"""The live alert job: score landing message files and write critical alerts.

The frozen model (IDF weights and label order are never refitted on stream
data) is applied to the streaming plan once, at start. Each micro-batch is
then written to a folder of its own, each row with its ``outcome``:

* ``alert``  - rows predicted at the alert level;
* ``reject`` - rows that cannot be scored (no text, or unreadable lines);
* ``scored`` - the other rows, with key, file, arrival and prediction.

Every consumed row is written exactly once, so the three together are
the intake log: which batch consumed which file, and what it decided.

Each batch overwrites ``batch_id=<id>``. ``foreachBatch`` runs a batch again
after a failure with the same id and files, so a replay replaces all that an
earlier attempt wrote, also when it decides otherwise: alerts and rejects are
written exactly once across restarts. Rows are written by the executors;
nothing is collected on the driver.

A batch that fails either stops the query (``on_error='raise'``, the
default; restart it to retry the batch) or is logged to ``errors/`` with its
id and message and skipped (``on_error='skip'``; Spark then commits it and
does not retry it).
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from triage.operators import classifier as clf
from triage.operators import intake
from triage.schemas import LIVE_FIELDS_WITH_ID
from triage.session import path_exists

log = logging.getLogger(__name__)

OUTCOME_ALERT = "alert"
OUTCOME_REJECT = "reject"
OUTCOME_SCORED = "scored"
REASON_MISSING_TEXT = "missing_text"
REASON_UNPARSEABLE = "unparseable"

ROUTED_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("unit_id", T.StringType()),
    T.StructField("predicted_priority", T.StringType()),
    T.StructField("message_text", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])

# The batch id is the name of the folder.
WRITTEN_SCHEMA = T.StructType([f for f in ROUTED_SCHEMA.fields if f.name != "batch_id"])

ERROR_SCHEMA = T.StructType([T.StructField("error", T.StringType()), T.StructField("batch_id", T.LongType())])


@dataclass(frozen=True)
class AlertOutputs:
    """Output folder of one alert job and the checkpoint paired with it."""
    root: str

    @property
    def routed(self) -> str:
        return f"{self.root.rstrip('/')}/routed"

    @property
    def errors(self) -> str:
        return f"{self.root.rstrip('/')}/errors"

    @property
    def checkpoint(self) -> str:
        return f"{self.root.rstrip('/')}/checkpoint"


# Message files hold a few hundred bytes each. As usual, every one would count as
# 4 MB, and a batch of many would be looked up and read by far more tasks than it fills.
SMALL_FILE_SETTINGS = {
    "spark.sql.files.openCostInBytes": str(64 * 1024),
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def small_file_session(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` whose streams read many small files in few tasks.

    A stream looks up and reads its files by the settings of the session that defines it, as long as it runs.
    """
    session = spark.newSession()
    for name, value in (spark.conf.getAll | SMALL_FILE_SETTINGS).items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def landed_file_name() -> Column:
    """Name of the landed file as '<intake folder>/<file>' (the last two path parts).

    The file's modification time is its arrival time.
    """
    return F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/[^/]+)$", 1)


# How much older than the newest landed file another may be and still be read.
# Files beyond that are dropped from the checkpoint's memory of what was seen.
MAX_FILE_AGE = "365d"


# Opening a file costs far more than reading the few messages in it, so a collector may
# pack what landed into larger files. Each line then says where and when it landed.
LANDED_AT = [T.StructField("file_name", T.StringType()), T.StructField("arrival_ts", T.TimestampType())]


def read_landed_stream(spark: SparkSession, intake_dir: str, max_files: int | None = None,
                       schema: T.StructType = LIVE_FIELDS_WITH_ID, max_file_age: str = MAX_FILE_AGE,
                       packed: bool = False) -> DataFrame:
    """Newly landing JSON files under a declared schema, with ``file_name``.

    Keys outside the schema are not read. A line that doesn't fit the schema is
    kept as it is in ``line``. Files are admitted oldest first;
    ``max_files`` caps the files admitted per micro-batch (default: all new
    files). Consumed files are tracked in the query's checkpoint, so a file
    is consumed once even if it is listed again. Files more than
    ``max_file_age`` older than the newest one are ignored. In ``packed`` files
    each message also has the ``file_name`` and ``arrival_ts`` of the file it landed in.
    """
    landed_at = LANDED_AT if packed else []
    with_line = T.StructType(schema.fields + landed_at + [T.StructField("line", T.StringType())])
    reader = (small_file_session(spark).readStream.schema(with_line).option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", "line").option("maxFileAge", max_file_age))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    file_name, arrival_ts = landed_file_name(), F.col("_metadata.file_modification_time")
    if packed:  # an unreadable line has only the file that it was packed into
        file_name, arrival_ts = F.coalesce("file_name", file_name), F.coalesce("arrival_ts", arrival_ts)
    return reader.json(intake_dir).withColumns({"file_name": file_name, "arrival_ts": arrival_ts})


def scored_messages(model: PipelineModel, stream: DataFrame, level: str = "CRITICAL") -> DataFrame:
    """Apply the frozen model to a message stream and mark each row's outcome.

    The model is applied to the streaming plan once, when the query starts;
    micro-batches only execute it. Rows without text are rejects (they get
    no prediction); rows predicted at ``level`` are alerts. A reject of which
    no field could be read is unparseable.
    """
    scored = clf.score(model, stream)
    unread = F.col("line").isNotNull()
    for field in LIVE_FIELDS_WITH_ID.fieldNames():
        unread = unread & F.col(field).isNull()
    reason = F.when(unread, F.lit(REASON_UNPARSEABLE)).otherwise(F.lit(REASON_MISSING_TEXT))
    outcome = (F.when(F.col("message_text").isNull(), F.lit(OUTCOME_REJECT))
               .when(F.col("predicted_priority") == F.lit(level), F.lit(OUTCOME_ALERT))
               .otherwise(F.lit(OUTCOME_SCORED)))
    return (scored.withColumn("reason", F.when(F.col("message_text").isNull(), reason))
                  .withColumn("outcome", outcome))


def scored_lines(model: PipelineModel, lines: DataFrame, level: str = "CRITICAL", recover: bool = False) -> DataFrame:
    """Parse, score and mark raw JSON lines, cut-off ones too if ``recover`` (see ``triage.operators.intake``)."""
    return (intake.routed_with_recovery if recover else intake.routed_lines)(model, lines, level)


def route_batch(batch: DataFrame, keep_scored: bool = False) -> DataFrame:
    """One output row per consumed row, in one projection (one scan of the batch).

    Alert and reject rows keep every field. Other scored rows keep only their
    key, file, arrival and prediction (their text too when ``keep_scored``);
    together all rows are the intake log of which batch consumed which file.

    The projection is one SQL expression list: inside ``foreachBatch`` every
    Column-building call is a round trip to the JVM, and building the same
    projection column by column costs hundreds of them per batch.
    """
    full = "TRUE" if keep_scored else f"`outcome` IN ('{OUTCOME_ALERT}', '{OUTCOME_REJECT}')"
    detail = {"timestamp", "unit_id", "message_text", "line"}
    present = set(batch.columns)
    exprs = []
    for f in WRITTEN_SCHEMA.fields:
        kind = f.dataType.simpleString()
        if f.name not in present:
            value = "NULL"
        elif f.name in detail:
            value = f"CASE WHEN {full} THEN `{f.name}` END"
        else:
            value = f"`{f.name}`"
        exprs.append(f"CAST({value} AS {kind}) AS `{f.name}`")
    return batch.selectExpr(*exprs)


class AlertBatchWriter:
    """The ``foreachBatch`` function of the alert job.

    ``prepare_batch(batch, batch_id)`` may return a transformed batch, for
    example one carrying a validation that raises inside the write job;
    ``after_batch(batch_id)`` runs after the batch's output is written.
    """

    def __init__(self, outputs: AlertOutputs, on_error: str = "raise", keep_scored: bool = False,
                 prepare_batch: Callable[[DataFrame, int], DataFrame] | None = None,
                 after_batch: Callable[[int], None] | None = None):
        if on_error not in ("raise", "skip"):
            raise ValueError("on_error must be 'raise' or 'skip'")
        self.outputs = outputs
        self.on_error = on_error
        self.keep_scored = keep_scored
        self.prepare_batch = prepare_batch
        self.after_batch = after_batch

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        # One folder per batch: a replay replaces all that an earlier attempt wrote.
        folder, failure = f"{self.outputs.routed}/batch_id={batch_id}", f"{self.outputs.errors}/batch_id={batch_id}"
        spark = batch_df.sparkSession
        try:
            batch = self.prepare_batch(batch_df, batch_id) if self.prepare_batch is not None else batch_df
            route_batch(batch, self.keep_scored).write.mode("overwrite").parquet(folder)
            if self.on_error == "skip" and path_exists(spark, failure):
                # An earlier attempt failed and this replay did not.
                spark.createDataFrame([], "error string").write.mode("overwrite").parquet(failure)
        except Exception as err:
            if self.on_error != "skip":
                raise
            text = str(err).strip()
            message = text.splitlines()[0] if text else type(err).__name__
            log.warning("batch %s skipped: %s", batch_id, message)
            spark.createDataFrame([], WRITTEN_SCHEMA).write.mode("overwrite").parquet(folder)
            errors = spark.createDataFrame([(message,)], "error string")
            errors.write.mode("overwrite").parquet(failure)
        if self.after_batch is not None:
            self.after_batch(batch_id)


def _start(scored: DataFrame, outputs: AlertOutputs, writer: AlertBatchWriter, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    query = scored.writeStream.option("checkpointLocation", outputs.checkpoint).foreachBatch(writer)
    if available_now:
        query = query.trigger(availableNow=True)
    elif processing_time:
        query = query.trigger(processingTime=processing_time)
    return query.start()


def start_alert_stream(spark: SparkSession, model: PipelineModel, intake_dir: str, outputs: AlertOutputs,
                       max_files: int | None = None, on_error: str = "raise", keep_scored: bool = False,
                       available_now: bool = True, level: str = "CRITICAL",
                       prepare_batch: Callable[[DataFrame, int], DataFrame] | None = None,
                       after_batch: Callable[[int], None] | None = None,
                       processing_time: str | None = None, packed: bool = False) -> StreamingQuery:
    """Start the alert job over ``intake_dir``; resumes from the checkpoint in ``outputs``.

    ``available_now`` processes every file present at start (in batches of
    ``max_files``) and stops; otherwise the query keeps running, triggered
    every ``processing_time`` or back to back. ``packed`` is as in ``read_landed_stream``.
    """
    scored = scored_messages(model, read_landed_stream(spark, intake_dir, max_files, packed=packed), level)
    writer = AlertBatchWriter(outputs, on_error, keep_scored, prepare_batch, after_batch)
    return _start(scored, outputs, writer, available_now, processing_time)


def read_line_stream(spark: SparkSession, intake_dir: str, max_files: int | None = None,
                     max_file_age: str = MAX_FILE_AGE, packed: bool = False) -> DataFrame:
    """Newly landing files as raw lines, with ``file_name`` and ``arrival_ts``.

    ``packed`` files hold a JSON object per line: the raw ``line``, and the
    ``file_name`` and ``arrival_ts`` of the file it landed in. One that is no such object fails the job.
    """
    reader = small_file_session(spark).readStream.option("maxFileAge", max_file_age)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    if packed:
        return reader.schema(T.StructType(LANDED_AT + [T.StructField("line", T.StringType())])).option("mode", "FAILFAST").json(intake_dir)
    return reader.text(intake_dir).select(landed_file_name().alias("file_name"),
                                          F.col("_metadata.file_modification_time").alias("arrival_ts"),
                                          F.col("value").alias("line"))


def start_line_alert_stream(spark: SparkSession, model: PipelineModel, intake_dir: str, outputs: AlertOutputs,
                            max_files: int | None = None, on_error: str = "raise", level: str = "CRITICAL",
                            keep_scored: bool = False, available_now: bool = True,
                            after_batch: Callable[[int], None] | None = None,
                            processing_time: str | None = None, recover: bool = False,
                            packed: bool = False) -> StreamingQuery:
    """The tolerant alert job over raw JSON lines: parse, score, alert and quarantine.

    With ``recover``, cut-off lines are also scored, by the text that arrived whole.
    """
    scored = scored_lines(model, read_line_stream(spark, intake_dir, max_files, packed=packed), level, recover)
    writer = AlertBatchWriter(outputs, on_error, keep_scored, after_batch=after_batch)
    return _start(scored, outputs, writer, available_now, processing_time)


def run_alert_stream(spark: SparkSession, model: PipelineModel, intake_dir: str, outputs: AlertOutputs,
                     **options) -> None:
    """Process every file present now, then stop; a failed batch raises."""
    query = start_alert_stream(spark, model, intake_dir, outputs, available_now=True, **options)
    query.awaitTermination()


def read_outcome(spark: SparkSession, outputs: AlertOutputs, outcome: str) -> DataFrame:
    """Rows of one outcome across all batches (empty when none was written)."""
    try:
        routed = spark.read.schema(ROUTED_SCHEMA).parquet(outputs.routed)
    except AnalysisException:
        return spark.createDataFrame([], ROUTED_SCHEMA).drop("outcome")
    return routed.where(F.col("outcome") == F.lit(outcome)).drop("outcome")


def read_scored(spark: SparkSession, outputs: AlertOutputs) -> DataFrame:
    """Every scored row (alerted or not) across all batches."""
    return read_outcome(spark, outputs, OUTCOME_ALERT).unionByName(read_outcome(spark, outputs, OUTCOME_SCORED))


def read_alerts(spark: SparkSession, outputs: AlertOutputs) -> DataFrame:
    return read_outcome(spark, outputs, OUTCOME_ALERT).select(
        "batch_id", "message_id", "timestamp", "unit_id", "predicted_priority", "message_text", "file_name",
        "arrival_ts")


def read_rejects(spark: SparkSession, outputs: AlertOutputs) -> DataFrame:
    return read_outcome(spark, outputs, OUTCOME_REJECT).select(
        "batch_id", "message_id", "file_name", "timestamp", "unit_id", "reason", "line")


def read_quarantine(spark: SparkSession, outputs: AlertOutputs) -> DataFrame:
    """Rejected lines as they landed, with the text recovered from cut-off ones and its prediction."""
    return read_outcome(spark, outputs, OUTCOME_REJECT).select(
        "file_name", "reason", "line", F.when(F.col("reason") == F.lit(REASON_UNPARSEABLE), F.col("message_text"))
        .alias("recovered_text"), "predicted_priority")


def read_intake(spark: SparkSession, outputs: AlertOutputs) -> DataFrame:
    """Consumed files per batch: file_name, rows, alerts, batch_id."""
    try:
        log_rows = spark.read.schema(ROUTED_SCHEMA).parquet(outputs.routed)
    except AnalysisException:
        log_rows = spark.createDataFrame([], ROUTED_SCHEMA)
    return log_rows.groupBy("file_name", "batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("outcome") == F.lit(OUTCOME_ALERT)).alias("alerts")).select(
        "file_name", "rows", "alerts", "batch_id")


def read_errors(spark: SparkSession, outputs: AlertOutputs) -> DataFrame:
    try:
        return spark.read.schema(ERROR_SCHEMA).parquet(outputs.errors).select("batch_id", "error")
    except AnalysisException:
        return spark.createDataFrame([], ERROR_SCHEMA)
