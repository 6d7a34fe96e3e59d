"""The landing folder: discovery and parsing of semicolon-separated broker CSV exports.

Discovery lists one folder, not recursively, the way Spark's own file index does on the driver:
only names and sizes are listed, never content. A candidate is a file directly in the folder whose
name ends in `.csv` (case-sensitive) and does not start with `.` or `_`. Zero-byte files are kept
in the manifest, because the file sources skip them and the load must still report them.

Parsing reads files line by line through Spark's text source, so one file may be spread over many
tasks and may have any size:

* the bytes must be valid UTF-8; a leading byte-order mark is dropped;
* records end at LF or CRLF, except inside a field that opens with a double quote, which runs to its
  closing quote (a doubled quote is one quote) and may hold `;` and line breaks; text between the
  closing quote and the next `;` or line end belongs to the field;
* a quote that never closes makes the whole file unreadable;
* the first non-blank record is the header, blank records are skipped, short rows are padded with
  NULL, and a row with more fields than the header makes the file unreadable;
* fields that are empty or a missing-value token become NULL; other text is kept as it is.

Whether a line begins inside a quoted field depends on all lines before it. Each line can only do one
of four things to that state: leave it, flip it, open it or close it. In most files no line leaves a
quote open, so every line is a record where it stands and none of them moves. For the others the
states are chained with window functions within each file split, then over one short row per split.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerlake.schemas import EXPORT_COLUMNS, HEADER_NAMES, NULL_TOKENS
from brokerlake.sources.scratch import stored

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("modified_ms", T.LongType(), False),
    ]
)

# One field: quoted (to its closing quote, doubled quotes inside, and what follows up to `;`) or not.
# Possessive quantifiers keep matching linear and stack-safe.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD = r"(?:" + _QUOTED + r'"[^;]*+|[^";][^;]*+)?'
_FIELDS = r"(?:" + _FIELD + r";)*+"
# The look-behind admits a last empty field.
FIELD_PATTERN = r"\G(?:(?!\z)|(?<=;))(" + _FIELD + r")(?:;|\z)"
# Lines that leave a quote open, when they begin outside quotes and when they begin inside.
OPENS = r"\A" + _FIELDS + _QUOTED + r"\z"
STAYS_OPEN = r'\A[^"]*+(?:""[^"]*+)*+(?:\z|"[^;]*+;' + _FIELDS + _QUOTED + r"\z)"
_BLANK = r"^[ \t]*\r?\z"

# Reasons a candidate file is unreadable, in the order they are checked.
REASONS = ("empty", "encoding", "quote", "fields")


def is_candidate(name: str) -> bool:
    return name.endswith(".csv") and not name.startswith((".", "_"))


def _glob_escape(path: str) -> str:
    return re.sub(r"([\\\[\]{}*?^])", r"\\\1", path)


def file_uri(path) -> str:
    """A Hadoop path as Spark's file metadata spells it."""
    return re.sub("^file:///", "file:/", path.toUri().toString())


def list_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate files of the landing folder: source_file, path, length, modified_at.

    A missing folder or a folder without candidates gives an empty manifest, not an error.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    rows = []
    if fs.exists(root):
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if st.isFile() and is_candidate(name):
                rows.append((name, file_uri(st.getPath()), int(st.getLen()), int(st.getModificationTime())))
    df = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    return df.withColumn("modified_at", F.timestamp_millis("modified_ms").cast("timestamp_ntz")).drop("modified_ms")


def list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """A manifest of the given files in their order, with their `place` in the list.

    Absent files have no path. A path listed twice has two rows.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    rows = []
    for place, name in enumerate(paths):
        path = jvm.org.apache.hadoop.fs.Path(name)
        fs = path.getFileSystem(conf)
        there = fs.exists(path) and not path.getName().startswith((".", "_"))
        status = fs.getFileStatus(path) if there else None
        found = status is not None and status.isFile()
        rows.append((path.getName(), file_uri(status.getPath()) if found else None, int(status.getLen()) if found else 0, place))
    return spark.createDataFrame(rows, "source_file string, path string, length long, place int")


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return list_landing(spark, folder).select("source_file", "length", "modified_at")


def _unquoted(f: Column) -> Column:
    quoted = r'(?s)\A"([^"]*+(?:""[^"]*+)*+)"(.*)\z'
    inner = F.replace(F.regexp_extract(f, quoted, 1), F.lit('""'), F.lit('"'))
    return F.when(f.startswith('"'), F.concat(inner, F.regexp_extract(f, quoted, 2))).otherwise(f)


def _field_value(f: Column) -> Column:
    """Unquote one raw field and map missing-value tokens to NULL."""
    unquoted = _unquoted(f)
    return F.when(~unquoted.isin(*NULL_TOKENS), unquoted)


def _fields(record: Column) -> Column:
    return F.when(~F.contains(record, F.lit('"')), F.split(record, ";")).otherwise(
        F.regexp_extract_all(record, F.lit(FIELD_PATTERN), 1)
    )


def _without_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.substr(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def _width(record: Column) -> Column:
    """Number of fields of a record."""
    return F.when(~F.contains(record, F.lit('"')), F.length(record) - F.length(F.replace(record, F.lit(";"))) + 1).otherwise(
        F.size(F.regexp_extract_all(record, F.lit(FIELD_PATTERN), 1))
    )


def _totals(order: Column | str) -> list[Column]:
    """Aggregates over the records of a file."""
    return [F.count("record").alias("n"), F.max("width").alias("width"), F.min_by("record", order).alias("header")]


@dataclass
class ParsedFiles:
    """Parsed candidates: `files` has one row each, `records` one row per record of their text.

    files: the manifest's columns, reason (NULL when readable), header, rows (data rows).
    records: path, record_no (1 is the header), record. They are read when first asked for, so
    reports about headers and counts read the text once and store none of it.
    """

    files: DataFrame
    read_records: Callable[[], DataFrame]

    @cached_property
    def records(self) -> DataFrame:
        return self.read_records()

    @property
    def readable(self) -> DataFrame:
        return self.files.where(F.col("reason").isNull())

    @property
    def unreadable(self) -> DataFrame:
        return self.files.where(F.col("reason").isNotNull()).select("source_file", "reason")

    def with_files(self, files: DataFrame) -> ParsedFiles:
        """The same records under another table of files, with fewer rows or more columns."""
        return ParsedFiles(files, lambda: self.records)


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Every line with its file and split, in order within a split."""
    return spark.read.option("lineSep", "\n").text([_glob_escape(unquote(p)) for p in paths]).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("line"),
    )


def _opens(line: Column) -> Column:
    return F.contains(line, F.lit('"')) & line.rlike(OPENS)


def _plain_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Records of files in which every line is one: no line leaves a quote open."""
    lines = _read_lines(spark, paths).where(~F.col("line").rlike(_BLANK))
    rows = stored(lines.select("path", "split", F.monotonically_increasing_id().alias("pos"), _without_cr(F.col("line")).alias("record")))
    splits = rows.groupBy("path", "split").agg(F.count("*").alias("n"), F.min("pos").alias("first"))
    before = F.sum("n").over(Window.partitionBy("path").orderBy("split")) - F.col("n")
    # One short row per split; Spark broadcasts the table while it is small.
    offsets = splits.select("path", "split", (before - F.col("first") + 1).alias("offset"))
    return rows.join(offsets, ["path", "split"]).select("path", (F.col("pos") + F.col("offset")).alias("record_no"), "record")


def _records_over_lines(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, DataFrame]:
    """Records of files in which some line leaves a quote open, and the paths whose last quote never closes.

    The latter have no records.
    """
    lines = _read_lines(spark, paths).withColumn("pos", F.monotonically_increasing_id())
    line, here = F.col("line"), Window.partitionBy("path", "split").orderBy("pos")
    lines = lines.withColumns({
        "blank": line.rlike(_BLANK), "opens": _opens(line).cast("int"),
        "stays": (~F.contains(line, F.lit('"')) | line.rlike(STAYS_OPEN)).cast("int"),
    })
    # After a line the state is `anchor` flipped `flips` times; the anchor is unknown until a line sets it.
    lines = lines.withColumn("flips", F.sum(F.when((F.col("opens") == 1) & (F.col("stays") == 0), 1).otherwise(0)).over(here) % 2)
    sets = F.when(F.col("opens") == F.col("stays"), (F.col("opens") + F.col("flips")) % 2)
    lines = lines.withColumn("anchor", F.last(sets, ignorenulls=True).over(here))
    # Whether a line begins inside quotes, if the split begins outside (0) or inside (1), and the records begun so far.
    for start in (0, 1):
        inside = (F.coalesce(F.lag("anchor").over(here), F.lit(start)) + F.lag("flips", 1, 0).over(here)) % 2
        lines = lines.withColumn(f"inside{start}", inside)
    begun = {f"n{s}": F.sum(F.when((F.col(f"inside{s}") == 0) & ~F.col("blank"), 1).otherwise(0)).over(here) for s in (0, 1)}
    traced = stored(lines.withColumns(begun).drop("opens", "stays"))

    # One short row per split: how it ends follows from how the one before it ends.
    splits = Window.partitionBy("path").orderBy("split")
    ends = traced.groupBy("path", "split").agg(F.max_by(F.struct("anchor", "flips", "n0", "n1"), "pos").alias("end")).select("path", "split", "end.*")
    ends = ends.withColumn("total", F.sum("flips").over(splits) % 2)
    known = F.last(F.when(F.col("anchor").isNotNull(), (F.col("anchor") + F.col("flips") + F.col("total")) % 2), ignorenulls=True).over(splits)
    ends = ends.withColumn("after", (F.coalesce(known, F.lit(0)) + F.col("total")) % 2).withColumn("start", F.lag("after", 1, 0).over(splits))
    n = F.when(F.col("start") == 0, F.col("n0")).otherwise(F.col("n1"))
    starts = stored(ends.select("path", "split", "start", "after", (F.sum(n).over(splits) - n).alias("offset")))
    never_closed = starts.groupBy("path").agg(F.max_by("after", "split").alias("after")).where("after = 1").select("path")

    placed = traced.join(starts.join(never_closed, "path", "left_anti").select("path", "split", "start", "offset"), ["path", "split"])
    inside, count = (F.when(F.col("start") == 0, F.col(f"{c}0")).otherwise(F.col(f"{c}1")) for c in ("inside", "n"))
    whole = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("split", "pos", "line"))), lambda x: x["line"]), "\n")
    records = placed.where((inside == 1) | ~F.col("blank")).groupBy("path", (F.col("offset") + count).alias("record_no")).agg(whole.alias("record"))
    return stored(records.withColumn("record", _without_cr(F.col("record")))), never_closed


def parse_files(spark: SparkSession, manifest: DataFrame) -> ParsedFiles:
    """Parse the files of a manifest; the manifest's paths reach the driver, their content does not."""
    paths = sorted({r.path for r in manifest.select("path", "length").collect() if r.length})
    no_records = spark.createDataFrame([], "path string, record_no long, record string")
    if not paths:
        nothing = [F.lit("empty").alias("reason"), F.lit(None).cast("array<string>").alias("header"), F.lit(0).cast("long").alias("rows")]
        return ParsedFiles(manifest.select("*", *nothing), lambda: no_records)
    line = F.col("line")
    record = F.when(~line.rlike(_BLANK), _without_cr(line)).alias("record")
    lines = _read_lines(spark, paths).select(
        "path", F.struct("split", F.monotonically_increasing_id().alias("pos")).alias("at"), record, F.is_valid_utf8(line).alias("valid"), _opens(line).alias("opens"),
    ).withColumn("width", _width(F.col("record")))
    first = F.when(F.col("record").isNotNull(), F.col("at"))
    found = stored(lines.groupBy("path").agg(F.bool_and("valid").alias("valid"), F.bool_or("opens").alias("opens"), *_totals(first)))
    chained = [r.path for r in found.where("opens").select("path").collect()]
    read, open_quote = [], F.lit(False)
    if chained:
        over_lines, never_closed = _records_over_lines(spark, chained)
        read.append(lambda: over_lines)
        totals = over_lines.withColumn("width", _width(F.col("record"))).groupBy("path").agg(*_totals("record_no"))
        joined = found.where("opens").select("path", "valid", "opens").join(totals, "path", "left")
        found = found.where("NOT opens").unionByName(joined).join(never_closed.withColumn("open_quote", F.lit(True)), "path", "left")
        open_quote = F.coalesce("open_quote", F.lit(False))
    plain = sorted(set(paths) - set(chained))
    if plain:
        read.append(lambda: _plain_records(spark, plain))
    header, n = F.col("header"), F.coalesce("n", F.lit(0))
    reason = (
        F.when((n == 0) & ~open_quote, "empty").when(~F.col("valid"), "encoding").when(open_quote, "quote").when(F.col("width") > _width(header), "fields")
    )
    files = manifest.join(found, "path", "left").select(
        *manifest.columns, reason.alias("reason"), F.transform(_fields(header), _unquoted).alias("header"), F.greatest(n - 1, F.lit(0)).alias("rows")
    )
    return ParsedFiles(stored(files), lambda: reduce(DataFrame.unionByName, [records() for records in read]))


def header_positions(header: Column) -> list[Column]:
    """Position (1-based, 0 when absent) of each export column in a header."""
    return [F.array_position(header, h).alias(f"_pos_{c}") for h, c in EXPORT_COLUMNS]


def explode_rows(parsed: ParsedFiles, *keep: str) -> DataFrame:
    """One row per data row of readable files: source_file, row_in_file (from 1), the 13 fields.

    `keep` names further columns of the files. The files' table is joined by path; Spark broadcasts
    it while it is small.
    """
    files = parsed.readable.select("path", "source_file", *keep, *header_positions(F.col("header")))
    fields = F.transform(_fields(F.col("record")), _field_value)
    rows = parsed.records.where("record_no > 1").join(files, "path").withColumn("_fields", fields)
    values = [F.when(F.col(f"_pos_{c}") > 0, F.try_element_at("_fields", F.col(f"_pos_{c}").cast("int"))).alias(c) for _, c in EXPORT_COLUMNS]
    return rows.select("source_file", *keep, (F.col("record_no") - 1).cast("int").alias("row_in_file"), *values)


def header_report(readable: DataFrame) -> DataFrame:
    """Required export columns a header lacks, extra columns it carries, and whether it is reordered."""
    required = F.array(*[F.lit(h) for h in HEADER_NAMES])
    header = F.col("header")
    present_in_header_order = F.array_distinct(F.filter(header, lambda h: F.array_contains(required, h)))
    present_in_required_order = F.filter(required, lambda h: F.array_contains(header, h))
    return readable.select(
        "source_file",
        F.filter(required, lambda h: ~F.array_contains(header, h)).alias("missing"),
        F.filter(header, lambda h: ~F.array_contains(required, h)).alias("extra"),
        (present_in_header_order != present_in_required_order).alias("reordered"),
    )


def rows_per_file(readable: DataFrame) -> DataFrame:
    return readable.select("source_file", "rows")


def landing_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every data row of every readable candidate file, aligned by header name."""
    parsed = parse_files(spark, list_landing(spark, folder))
    return explode_rows(parsed).drop("row_in_file")
