"""Web archives: writing pages as WARC files, and reading them back in parallel.

A WARC record begins with a version line, but a payload may hold the same bytes. So a record is
real only if the chain of records from the start of its file leads to it. Tasks read
byte ranges of the files. Each finds every candidate and where its successor should begin, and
follows these steps within its range. The remaining steps, from range to range, are closed by
pointer jumping; a second pass then reads the records that are reached.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesengine.session import fresh_dir, remove_made, save

VERSION_LINE = "WARC/1.0\r\n"
END_OF_RECORD = "\r\n\r\n"
MIN_REVISIT_BYTES = 100

_MARK = len(VERSION_LINE)
_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d+)[ \t]*\r?$")
RECORDS = "file string, start long, end long, whole boolean, headers string, payload binary"


def write_archive(pages: DataFrame, folder: str, captured: datetime | None = None, min_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files into a new ``folder``, one record for each row.

    Of pages with equal html of at least ``min_bytes`` bytes, that with the smallest page_id is written as a
    response; the others are revisits, which refer to it and have no payload. Null html is an empty payload.
    Rows that repeat the smallest page_id are responses too, as are pages without a page_id.
    """
    when = (captured or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("digest"))
    ids = pages.where((F.octet_length("html") >= min_bytes) & F.col("page_id").isNotNull()).select("page_id", "digest")
    first = ids.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
    revisits = ids.join(first, "digest").where("page_id > first").select("page_id", "digest", "first").distinct()
    revisits, _ = save(revisits, "revisits")  # so Spark knows its size, and sends it to the pages if it is small
    lines = [
        F.lit(VERSION_LINE + "WARC-Type: "), F.when(F.col("first").isNull(), "response").otherwise("revisit"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {when}\r\nWARC-Target-URI: "),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", ""),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.lit("\r\nWARC-Payload-Length: "), F.octet_length("html").cast("string"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">")), F.lit("")),
        F.lit("\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.when(F.col("first").isNull(), F.octet_length("html")).otherwise(0).cast("string"),
        F.lit("\r\n\r\n"), F.when(F.col("first").isNull(), F.col("html")).otherwise(""),
    ]
    records = pages.join(revisits, ["page_id", "digest"], "left").select(F.concat(*lines).alias("value"))
    records.write.option("lineSep", END_OF_RECORD).text(folder)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], int, int, bytes]]:
    """What follows each version line, with its byte range and the places within it where the line and the next one begin."""
    place: tuple[str, int] | None = None
    at = 0
    for batch in batches:
        for file, block, value in zip(*(batch.column(c) for c in ("file", "block", "value")), strict=True):
            here, text = (file.as_py(), block.as_py()), value.as_py()
            if here != place:
                place, at = here, 0 if here[1] else -_MARK  # no line comes before the first row of a file
            yield here, at, at + _MARK + len(text), text
            at += _MARK + len(text)


def _successor(at: int, text: bytes) -> tuple[int, int, int] | None:
    """Where a record's payload begins and ends in ``text``, and where the next record begins; None if it has no length."""
    head = text.find(b"\r\n\r\n")
    length = _LENGTH.search(text, 0, head + 2) if head >= 0 else None
    if not length:
        return None
    return head + 4, head + 4 + int(length[1]), at + _MARK + head + 4 + int(length[1]) + len(END_OF_RECORD)


def _candidates_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every candidate the first place beyond the byte range that its chain leads to, and the range's length."""

    def followed() -> pa.RecordBatch:
        leads: dict[int, int | None] = {}
        for at, to in reversed(steps):
            leads[at] = to if to is not None and to >= length else leads.get(to)
        rows = [(*place, length, at, to) for at, to in leads.items() if to is not None] or [(*place, length, None, None)]
        types = [pa.string(), *[pa.int64()] * 4]
        names = ["file", "block", "length", "at", "to"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    place, length, steps = None, 0, []
    for here, at, end, text in _rows(batches):
        if here != place:
            if place:
                yield followed()
            place, steps = here, []
        length = end
        if at >= 0 and (found := _successor(at, text)):
            steps.append((at, found[2]))
    if place:
        yield followed()


def _records_task(batches: Iterable[pa.RecordBatch], entries: dict[tuple[str, int], tuple[int, int | None]]) -> Iterator[pa.RecordBatch]:
    """Records that begin in this byte range, and what lies before the first of them as the end of an earlier one."""
    out: list[tuple] = []
    held = 0
    place, base, expected, record = None, 0, None, None

    def flush() -> Iterator[pa.RecordBatch]:
        nonlocal held
        types = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.string(), pa.binary()]
        names = ["file", "start", "end", "whole", "headers", "payload"]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names=names)
        out.clear()
        held = 0

    def close() -> None:
        nonlocal record, held
        if record:
            start, to, headers, parts, length = record
            payload = b"".join(parts)
            whole = headers is not None and len(payload) >= length
            out.append((place[0], base + start, base + to, whole, headers, payload[:length] if whole else payload))
            held += len(payload)
        record = None

    for here, at, _, text in _rows(batches):
        if here != place:
            close()
            place = here
            base, expected = entries[here]
            if expected is not None and expected > 0:
                record = (0, expected, None, [], 0)  # the end of a record that began in an earlier range
        if at < 0:
            continue
        if at == expected:
            close()
            first, last, expected = _successor(at, text)
            record = (at, expected, text[: first - 4].decode("utf-8", "replace"), [text[first:]], last - first)
        elif record:
            record[3].append(VERSION_LINE.encode() + text)
        if held > 1 << 24:
            yield from flush()
    close()
    yield from flush()


def _reached(spark: SparkSession, steps: DataFrame, ranges: DataFrame) -> DataFrame:
    """Places at which a chain from the start of a file enters a byte range: ``file``, ``at``.

    In each round, every place reached leads on to another one, and then every step is joined with the step
    that follows it; so the number of rounds is the logarithm of the number of ranges in a file.
    """
    reached = ranges.select("file", F.lit(0).cast("long").alias("at")).distinct()
    met = steps.select("file", F.col("to").alias("at")).union(reached).distinct()
    steps, folder = save(steps.join(met, ["file", "at"], "left_semi"), "archive-steps")
    reached, _ = save(reached, "archive-entries")
    known = 0
    while (count := reached.count()) > known:
        known = count
        onward = reached.join(steps, ["file", "at"]).select("file", F.col("to").alias("at"))
        reached, _ = save(reached.union(onward).distinct(), "archive-entries")
        after = steps.select("file", F.col("at").alias("to"), F.col("to").alias("beyond"))
        longer, next_folder = save(steps.join(after, ["file", "to"]).select("file", "at", F.col("beyond").alias("to")), "archive-steps")
        remove_made(spark, folder)
        steps, folder = longer, next_folder
    return reached


def _with_fixed_ranges(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` that cuts files into the same byte ranges each time.

    Otherwise the ranges would change with the number of cores, as executors join or get lost between two scans.
    """
    fixed = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            fixed.conf.set(key, value)
    if not fixed.conf.get("spark.sql.files.minPartitionNum", None):
        fixed.conf.set("spark.sql.files.minPartitionNum", str(spark.sparkContext.defaultParallelism))
    return fixed


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records of the uncompressed WARC files in ``folder``.

    Returns ``file``, ``start`` (the record's first byte), ``headers`` (as text) and ``payload``. Version lines
    inside payloads begin no records. A file is read up to its first record without a valid length.
    """
    spark = _with_fixed_ranges(spark)
    lines = spark.read.option("lineSep", VERSION_LINE).text(folder)
    meta = F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")
    lines = lines.select(*meta, F.col("value").cast("binary").alias("value"))
    found, _ = save(lines.mapInArrow(_candidates_task, "file string, block long, length long, at long, to long"), "archive-candidates")
    ranges = found.select("file", "block", "length").distinct()
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ranges, _ = save(ranges.withColumn("base", F.coalesce(F.sum("length").over(earlier), F.lit(0))), "archive-ranges")
    steps = found.where("to is not null").join(ranges.select("file", "block", "base"), ["file", "block"])
    reached = _reached(spark, steps.select("file", (F.col("base") + F.col("at")).alias("at"), (F.col("base") + F.col("to")).alias("to")), ranges)

    entered = ranges.join(reached, "file", "left").where("at >= base").groupBy("file", "block", "base").agg(F.min("at").alias("at"))
    every = ranges.join(entered.select("file", "block", "at"), ["file", "block"], "left")
    # one entry for each byte range, which is one for each task that Spark itself keeps track of
    entries = {(r["file"], r["block"]): (r["base"], None if r["at"] is None else r["at"] - r["base"]) for r in every.collect()}
    records = lines.mapInArrow(lambda b: _records_task(b, entries), RECORDS)
    whole = records.where("whole").select("file", "start", "headers", "payload")
    if all(at == 0 for _, at in entries.values()):
        return whole
    # some record's payload holds a version line beyond the border of a range: join its parts
    parts = records.where("not whole").groupBy("file", "end").agg(F.sort_array(F.collect_list(F.struct("start", "headers", "payload"))).alias("p"))
    joined = F.aggregate("p", F.lit(b""), lambda a, x: F.concat(a, x["payload"]))
    length = F.regexp_extract(F.col("p")[0]["headers"], r"(?im)^content-length:[ \t]*(\d+)", 1).cast("int")
    parts = parts.select("file", F.col("p")[0]["start"].alias("start"), F.col("p")[0]["headers"].alias("headers"), F.substring(joined, F.lit(1), length).alias("payload"))
    return whole.union(parts.where("headers is not null"))


def header(name: str, pattern: str = "(.*?)") -> Column:
    """The value of a record's header, or the part of it that ``pattern`` captures; null if there is none."""
    value = F.regexp_extract("headers", rf"(?im)^{name}:[ \t]*{pattern}[ \t]*\r?$", 1)
    return F.when(value != "", value)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, read those back, and return each page's record."""
    folder = fresh_dir(spark, "archive")
    write_archive(spark.read.parquet(f"{data_dir}/pages.parquet").select(F.col("page_id").cast("long"), "url", "html"), folder)
    kind = header("WARC-Type")
    page = "<urn:page:(.*)>"
    return read_archive(spark, folder).select(
        header("WARC-Record-ID", page).cast("long").alias("page_id"),
        F.when(kind == "revisit", header("WARC-Payload-Length").cast("long")).otherwise(F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(kind == "revisit", header("WARC-Payload-Digest", "sha256:(.*)")).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        kind.alias("record_type"),
        header("WARC-Refers-To", page).cast("long").alias("refers_to"),
    )
