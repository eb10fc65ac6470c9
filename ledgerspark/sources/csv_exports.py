"""Landed CSV exports to all-string rows, binding columns by each file's own header.

Spark's CSV reader binds a user schema by position, which silently swaps values
when files in one folder order their columns differently, and reads a file with
quoted line breaks in one task. The scan here reads small files whole, many in one
task, and large ones as lines, which splits them over tasks; the tasks turn both
into records (`csv_records`). Large files need a first pass that finds where
records begin. Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from ledgerspark.functions.text import UNKNOWN_COUNTERPART
from ledgerspark.plans.workspace import stored
from ledgerspark.profiles import (
    BANK_PROFILES,
    BANK_RAW_CELLS,
    BROKER_PROFILES,
    BROKER_RAW_CELLS,
    DEFAULT_BANK_PROFILE,
)
from ledgerspark.sources import csv_records
from ledgerspark.sources.csv_records import Block, Layout
from ledgerspark.sources.registry import attach_sources, sources_of_kind

LISTING_TASKS_FROM = "spark.sql.sources.parallelPartitionDiscovery.threshold"
FILE = "path string, modificationTime timestamp, length long, content binary"
BYTES_PER_BATCH = 2**30  # what a stream takes per micro-batch, however many files that is
MANUAL_TRADE_COLUMNS = ["date", "type", "isin", "name", "shares", "price", "total", "currency"]


def _bind_schema(cells: list) -> StructType:
    return StructType(
        [StructField("source_file", StringType()), StructField("landed_at", TimestampType()),
         StructField("line_no", IntegerType()),
         StructField("cell_count", IntegerType())]
        + [StructField(c, StringType()) for c in cells]
    )


def _relative_to(root: str):
    """Function that turns a file's URI into its path under ``root``."""
    prefix = root.rstrip("/") + "/" if root else ""

    def relative(path: str) -> str:
        for p in (prefix, prefix.replace("file:", "", 1), "file:" + prefix, "file://" + prefix):
            if p and path.startswith(p):
                return path[len(p):]
        return path

    return relative


def _missing(spark: SparkSession, path: str) -> bool:
    from ledgerspark.plans.warehouse import path_exists

    return not path_exists(spark, path)


@contextmanager
def listed_by_driver(spark: SparkSession) -> Iterator[None]:
    """Let the driver list folders itself: it needs one call a folder, and tasks would send it a record for each file."""
    before = spark.conf.get(LISTING_TASKS_FROM)
    spark.conf.set(LISTING_TASKS_FROM, 2**31 - 1)
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS_FROM, before)


def stream_session(spark: SparkSession) -> SparkSession:
    """A session set like this one, in which file streams also list files on the driver, for as long as they run."""
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            own.conf.set(name, value)
    own.conf.set(LISTING_TASKS_FROM, 2**31 - 1)
    return own


def _place() -> list:
    """The file that text comes from, and the first byte of its block."""
    return [
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_block_start").alias("block"),
    ]


def _never_split(spark: SparkSession) -> int:
    """Size up to which Spark reads a file in one task, whatever else it reads."""
    conf = spark._jsparkSession.sessionState().conf()
    return min(conf.filesOpenCostInBytes(), conf.filesMaxPartitionBytes())


def _blocks(lines: DataFrame, layout: Layout) -> dict:
    """What each task must know of the blocks of large files, by (file, first byte).

    Takes a few hundred bytes on the driver for each block of a file above the open cost (4 MB by default).
    """
    spark = lines.sparkSession
    seen = stored(lines.mapInArrow(lambda x: csv_records.survey(x, layout), csv_records.SURVEY), "csv-blocks")
    notes: dict = {}
    for row in seen.drop("rest").collect():
        notes.setdefault(row["path"], {}).setdefault(row["block"], {})[row["inside"]] = row
    known, broken = {}, []
    for path, own in notes.items():
        inside, before, owner = False, 0, None
        for block in sorted(own):
            row = own[block][inside]
            known[path, block] = Block(own[0][False]["header"], before, row["skipped"], [])
            if inside:
                broken.append((path, block, owner))
            if row["begun"]:
                owner = block
            before, inside = before + row["begun"], row["open"]
    if broken:
        wanted = spark.createDataFrame([x[:2] for x in broken], "path string, block long")
        rest = {(r["path"], r["block"]): r["rest"] for r in seen.filter("inside").join(wanted, ["path", "block"], "left_semi").collect()}
        for path, block, owner in broken:
            lines_of = rest[path, block]
            if lines_of is None:  # the quoted cell fills the whole block, or much of it
                values = lines.filter((F.col("file_path") == path) & (F.col("block") == block)).select("value").limit(notes[path][block][True]["skipped"])
                lines_of = csv_records.text_lines(values.toArrow()["value"].combine_chunks())
            known[path, owner].rest.extend(lines_of)
    return known


def scan_csv(spark: SparkSession, paths: list, raw_by_header: dict, cells: list, sep: str, root: str = "",
             recursive: bool = False, trim_headers: bool = False, quote: str = '"', stream: bool = False,
             max_files_per_trigger: int | None = None) -> DataFrame:
    """All-string rows of the CSV files at ``paths`` (files, or folders of ``*.csv``).

    ``raw_by_header`` maps a header name to the output cell it fills; a cell
    whose header a file lacks is null. ``source_file`` is reported relative to
    ``root``. Missing paths give no rows and no error. Damaged characters come
    out as U+FFFD. A stream reads each file whole, so its files must be under 2 GB.
    """
    if stream:
        from ledgerspark.plans.warehouse import ensure_dir

        # A file stream watches its folder; an empty landing folder simply yields nothing yet.
        ensure_dir(spark, paths[0])
    existing = paths if stream else [p for p in paths if not _missing(spark, p)]
    schema = _bind_schema(cells)
    if not existing:
        return spark.createDataFrame([], schema)
    layout, relative = Layout(raw_by_header, cells, sep, quote, trim_headers), _relative_to(root)
    reader = (stream_session(spark).readStream if stream else spark.read).format("binaryFile").schema(FILE)
    reader = reader.option("pathGlobFilter", "*.csv").option("recursiveFileLookup", recursive)
    if stream:
        limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BYTES_PER_BATCH)
        small, large = reader.option(*limit).load(paths[0]), []
    else:
        with listed_by_driver(spark):
            files = reader.load(existing)
        may_split = F.col("_metadata.file_size") > _never_split(spark)
        small, large = files.where(~may_split), [row[0] for row in files.where(may_split).select("_metadata.file_path").collect()]
    # Spark gives each task a few dozen small files; many more fit in one, which saves most of the tasks.
    contents = small.select(F.col("content").alias("value"), *_place()).coalesce(int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = contents.mapInArrow(lambda x: csv_records.bind(x, layout, relative, {}, True), schema)
    if large:
        lines = spark.read.option("lineSep", "\n").text(large).select(F.col("value").cast("binary").alias("value"), *_place())
        blocks = _blocks(lines, layout)
        rows = rows.unionByName(lines.mapInArrow(lambda x: csv_records.bind(x, layout, relative, blocks, False), schema))
    return rows


def _source_paths(registry: DataFrame, kind: str, root: str, enabled_only: bool) -> list:
    """(source_id, profile, folder) of configured sources; the registry is small configuration."""
    rows = sources_of_kind(registry, kind, enabled_only).select("source_id", "profile", "path").collect()
    return [(r["source_id"], r["profile"], f"{root.rstrip('/')}/{r['path'].lstrip('/')}") for r in rows]


def _scan_sources(spark, registry, kind, profiles, cells, sep, root, enabled_only, recursive, stream=False,
                  max_files_per_trigger=None):
    frames = []
    for source_id, profile, folder in _source_paths(registry, kind, root, enabled_only):
        raw_by_header = profiles[profile].raw_by_header
        scanned = scan_csv(spark, [folder], raw_by_header, cells, sep, root=root, recursive=recursive,
                           stream=stream, max_files_per_trigger=max_files_per_trigger)
        frames.append(scanned.select(F.lit(source_id).alias("source_id"), "*"))
    if not frames:
        return spark.createDataFrame([], _bind_schema(cells)).select(F.lit(None).cast("string").alias("source_id"), "*")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def scan_bank_exports(spark: SparkSession, registry: DataFrame, root: str, enabled_only: bool = True,
                      recursive: bool = True, stream: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of every configured bank_csv source's landed files (comma-separated)."""
    return _scan_sources(spark, registry, "bank_csv", BANK_PROFILES, BANK_RAW_CELLS, ",", root, enabled_only,
                         recursive, stream, max_files_per_trigger)


def scan_broker_exports(spark: SparkSession, registry: DataFrame, root: str, enabled_only: bool = True,
                        recursive: bool = True, stream: bool = False,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of every configured broker_csv source's landed files (semicolon-separated)."""
    return _scan_sources(spark, registry, "broker_csv", BROKER_PROFILES, BROKER_RAW_CELLS, ";", root, enabled_only,
                         recursive, stream, max_files_per_trigger)


# The fields that a received bank file is read for.
RECEIVED_FIELDS = ["date", "amount", "counterpart", "description", "card_usage"]


def scan_received_files(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Lines of bank export files held whole in a table, with their source's columns.

    ``files`` has file_id, source_id, source_file, landed_at and the bytes as content. Files
    of enabled bank_csv sources are read, each by its own header; a file without a
    counterpart column counts as paid to an unknown counterpart.
    """
    files = attach_sources(files, registry, "bank_csv")
    cells = [BANK_PROFILES[DEFAULT_BANK_PROFILE].fields[f] for f in RECEIVED_FIELDS]
    layouts = {name: Layout(profile.raw_by_header, cells, absent={"counterpart": UNKNOWN_COUNTERPART}) for name, profile in BANK_PROFILES.items()}
    rows = files.select(F.struct(*(c for c in files.columns if c != "content")).alias("file"), "content")
    schema = f"file {rows.schema['file'].dataType.simpleString()}, line_no int, cell_count int, needed_cells int, " + ", ".join(f"{c} string" for c in cells)
    return rows.mapInArrow(lambda x: csv_records.bind_contents(x, layouts), schema).select("file.*", "line_no", "cell_count", "needed_cells", *cells)


def scan_manual_trades(spark: SparkSession, paths: list, root: str = "", recursive: bool = False) -> DataFrame:
    """The hand-kept trade list, typed.

    The list is written with a space after each comma; names and values are
    trimmed. Dates are year-month-day, null when invalid or empty; numbers use a
    dot and are null when empty or unparseable. Rows are never dropped.
    """
    by_header = {c: c for c in MANUAL_TRADE_COLUMNS}
    return typed_manual_trades(scan_csv(spark, paths, by_header, MANUAL_TRADE_COLUMNS, ",", root=root, recursive=recursive,
                                        trim_headers=True))


def typed_manual_trades(raw: DataFrame) -> DataFrame:
    """All-string lines of the hand-kept trade list with trimmed text, dates and decimals."""
    from ledgerspark import functions as LF

    def text(c):
        return F.nullif(LF.utrim(F.col(c)), F.lit(""))

    def number(c, p, s):
        return LF.rounded(LF.value_of_clean(LF.utrim(F.col(c))), p, s)

    return raw.select(
        "source_file",
        "line_no",
        LF.iso_date(F.col("date")).alias("date"),
        text("type").alias("type"),
        text("isin").alias("isin"),
        text("name").alias("name"),
        number("shares", 18, 8).alias("shares"),
        number("price", 12, 4).alias("price"),
        number("total", 12, 2).alias("total"),
        text("currency").alias("currency"),
    )
