"""ZIP archives of per-state address CSV files.

Downloaded sources arrive as ZIP archives holding ``us/<state>/<source>.csv`` members
next to layer descriptions, city extracts, partial files and licences. The ingest
keeps the proper CSV members and turns their lines into raw address rows tagged with
the archive, member and state.

Two ways in, same result:

* a listing with a ``content`` column (as ``spark.read.format("binaryFile")`` or a
  stored table gives): each task unpacks the archives of its rows, streaming every
  member in batches of lines;
* a listing with ``path`` only (read with ``binaryFile`` and the content column
  pruned, so nothing but file names and sizes is read): the members are listed from
  each archive's central directory and dealt to tasks by their size, and every task opens
  its archives with random access on the shared file system and streams just its members.
  An archive larger than a task's memory is read this way, since only one batch of
  lines is held at a time.

Lines go through Python only as text; splitting them into fields is Spark's own CSV
parser (``from_csv``), with double-quoted values and doubled quotes. Fields are taken
by header name: a member whose header is not the standard field order has its lines
rewritten into that order first.
"""

from __future__ import annotations

import csv
import io
import itertools
import re
import sys
import zipfile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from addrkit.schemas import RAW_FIELDS
from addrkit.session import checkpoint

# Ship the unpacking code to executors by value, so it runs without the package being
# installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Members kept: us/<state>/<file>.csv, not a city extract or a partial file.
MEMBER_PATTERN = re.compile(r"^us/([^/]+)/([^/]+\.csv)$")
EXCLUDED_FILE_PREFIXES = ("city_of", "_")
# Lines handed to Spark per Arrow batch.
LINES_PER_BATCH = 8192
# Unpacked bytes a task reads, a larger member apart: one after the other, small members cost
# no task each.
TASK_BYTES = 64 << 20

LINE_SCHEMA = "archive string, member string, state string, line_no bigint, line string"


def kept_member(name: str) -> str | None:
    """The state folder of a member that is a proper source CSV file, else None."""
    m = MEMBER_PATTERN.match(name)
    if not m or m.group(2).startswith(EXCLUDED_FILE_PREFIXES):
        return None
    return m.group(1)


def _batch(archive, member, state, nos, lines):
    n = len(lines)
    return pa.RecordBatch.from_arrays(
        [pa.array([archive] * n, pa.string()), pa.array([member] * n, pa.string()),
         pa.array([state] * n, pa.string()), pa.array(nos, pa.int64()),
         pa.array(lines, pa.string())],
        names=["archive", "member", "state", "line_no", "line"])


def _reorder(raw_fields: list[str]):
    """A function putting a member's lines into the standard field order, or None.

    Members whose header already lists the raw fields in order need nothing. For
    others, each line is parsed with Python's csv module and written back with the
    fields in standard order (missing ones empty, extra ones left out), so that
    Spark's parser can take every line by position.
    """
    if raw_fields == RAW_FIELDS:
        return None
    pos = [raw_fields.index(f) if f in raw_fields else None for f in RAW_FIELDS]

    def fix(line: str) -> str:
        rec = next(csv.reader([line]), [])
        out = io.StringIO()
        csv.writer(out, lineterminator="").writerow(
            ["" if i is None or i >= len(rec) else rec[i] for i in pos])
        return out.getvalue()
    return fix


def _member_lines(zf: zipfile.ZipFile, archive: str, member: str, state: str):
    """Batches of (line_no, line) of one member, a carriage return before '\\n' removed."""
    nos, lines = [], []
    fix = None
    with zf.open(member) as fh:
        for i, raw in enumerate(fh, start=1):
            if raw.endswith(b"\n"):
                raw = raw[:-1]
            if raw.endswith(b"\r"):
                raw = raw[:-1]
            text = raw.decode("utf-8", errors="replace")
            if i == 1:
                fix = _reorder(next(csv.reader([text]), []))
            elif fix is not None and text:
                text = fix(text)
            nos.append(i)
            lines.append(text)
            if len(lines) >= LINES_PER_BATCH:
                yield _batch(archive, member, state, nos, lines)
                nos, lines = [], []
    if lines:
        yield _batch(archive, member, state, nos, lines)


def _lines_from_content(batches):
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, archive in enumerate(paths):
            data = contents[i].as_py()
            if data is None:
                continue
            with zipfile.ZipFile(io.BytesIO(data)) as zf:
                for name in zf.namelist():
                    state = kept_member(name)
                    if state is not None:
                        yield from _member_lines(zf, archive, name, state)


def _open(path: str):
    from pyarrow import fs as pafs
    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    filesystem, p = pafs.FileSystem.from_uri(path if "://" in path else "file://" + path)
    return filesystem.open_input_file(p)


def _list_members(batches):
    for batch in batches:
        for i, archive in enumerate(batch.column("path").to_pylist()):
            data = batch.column("content")[i].as_py() if batch.num_columns > 1 else None
            with _open(archive) if data is None else io.BytesIO(data) as fh, zipfile.ZipFile(fh) as zf:
                files = [i for i in zf.infolist() if not i.filename.endswith("/")]
            if files:
                names = [i.filename for i in files]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([archive] * len(names), pa.string()), pa.array(names, pa.string()),
                     pa.array(map(kept_member, names), pa.string()), pa.array([i.file_size for i in files], pa.int64())],
                    names=["archive", "member", "state", "size"])


def _lines_from_paths(batches):
    for batch in batches:
        rows = zip(batch.column("archive").to_pylist(), batch.column("member").to_pylist())
        for archive, members in itertools.groupby(rows, lambda row: row[0]):
            with _open(archive) as fh, zipfile.ZipFile(fh) as zf:
                for _, member in members:
                    yield from _member_lines(zf, archive, member, kept_member(member))


def archive_members(listing: DataFrame) -> DataFrame:
    """Every file in the archives: archive, member, its state if it is a proper source file, and size."""
    columns = [c for c in ("path", "content") if c in listing.columns]
    return listing.select(*columns).mapInArrow(_list_members, "archive string, member string, state string, size bigint")


def archive_lines(listing: DataFrame) -> DataFrame:
    """Lines of the kept members: archive, member, state, line_no, line.

    Uses the ``content`` column when the listing has one, else opens ``path`` and reads
    with a task per ``TASK_BYTES`` of unpacked members.
    """
    if "content" in listing.columns:
        return listing.select("path", "content").mapInArrow(_lines_from_content, LINE_SCHEMA)
    members = archive_members(listing).filter("state IS NOT NULL")
    so_far = F.sum("size").over(Window.partitionBy("archive").orderBy("member", "size"))
    dealt = checkpoint(members.select("archive", "member", "size", F.floor(so_far / TASK_BYTES).alias("part")))
    parts, size = dealt.agg(F.count_distinct("archive", "part"), F.coalesce(F.sum("size"), F.lit(0))).first()
    cores = listing.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, min(parts, max(size // TASK_BYTES, 4 * cores)))
    spread = dealt.repartition(tasks, "archive", "part").sortWithinPartitions("archive", "member")
    return spread.select("archive", "member").mapInArrow(_lines_from_paths, LINE_SCHEMA)


def archive_ingest(listing: DataFrame) -> DataFrame:
    """Raw address rows of the kept archive members, one per data line.

    Columns: archive, member, state and the eleven raw fields as written (an empty
    field gives NULL; no trimming). The header line of each member is skipped, as
    are empty lines. Repeated lines stay repeated.
    """
    lines = archive_lines(listing)
    lines = lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))
    schema = ", ".join(f"{f} STRING" for f in RAW_FIELDS)
    opts = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}
    parsed = lines.select("archive", "member", "state", F.from_csv("line", schema, opts).alias("r"))
    return parsed.select("archive", "member", "state", *[F.col(f"r.{f}").alias(f) for f in RAW_FIELDS])


def list_archives(spark, root: str, glob: str = "*.zip") -> DataFrame:
    """Archive paths and sizes under ``root``, without reading their content."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(root)
            .select("path", "length", "modificationTime"))
