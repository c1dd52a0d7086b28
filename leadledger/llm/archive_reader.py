"""Read WARC records from ZIP packages such as WACZ without extracting them.

The first step reads each package's central directory and indexes to get the byte range of every record. The second
reads only those ranges. In between, the ranges are a DataFrame, so they can be filtered and a large package can be
partitioned across many tasks. Packages are opened through PyArrow and can be on any file system it supports.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby, islice
from operator import itemgetter
from posixpath import basename

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from leadledger.llm.archive_writer import PACKAGE_SUFFIX
from leadledger.llm.warc_records import (
    PAGE_ID_FIELD,
    REVISIT,
    parse_index_line,
    parse_record,
)
from leadledger.llm.zip_directory import (
    STORED,
    ArchiveError,
    data_offset,
    inflate,
    read_directory,
    stream_member,
)
from leadledger.operators.arrow_tasks import Batches, map_arrow
from leadledger.operators.dedup import first_per_key
from leadledger.operators.skew import salted_join
from leadledger.sources.workspace import materialize

# Split size: records that start in the same split of a package are read by the same task.
MAX_READ_BYTES = 4 << 20
# Reading across a gap of up to this size is cheaper than making another request.
MAX_GAP_BYTES = 32 << 10
INDEX_BATCH_SIZE = 10_000

_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_WARC_SUFFIXES = (".warc", ".warc.gz")
_INDEX_COLUMNS = {
    "package": "string",
    "url": "string",
    "mime": "string",
    "offset": "long",
    "length": "long",
}
_RECORD_COLUMNS = {
    "record_id": "string",
    "record_type": "string",
    "page_id": "long",
    "url": "string",
    "date": "string",
    "stated_digest": "string",
    "refers_to_record": "string",
    "payload": "binary",
}


def _spark_schema(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def _to_record_batch(rows: list[tuple], columns: dict[str, str]) -> pa.RecordBatch:
    arrow_types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    arrays = [
        pa.array(values, arrow_types[dtype])
        for values, dtype in zip(zip(*rows), columns.values())
    ]
    return pa.record_batch(arrays, list(columns))


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    """Open a package for range reads, re-raising content errors as `ArchiveError` with the package URI."""
    file_system, path = FileSystem.from_uri(package)
    with file_system.open_input_file(path) as file:
        try:
            yield file
        except (ValueError, EOFError, zlib.error) as error:
            raise ArchiveError(f"{package}: {error}") from error


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _iter_index_entries(package: str) -> Iterator[tuple]:
    with _open_package(package) as file:
        members = read_directory(file)
        indexes = [
            member for member in members if member.name.endswith(_INDEX_SUFFIXES)
        ]
        warcs = {
            basename(member.name): member
            for member in members
            if member.name.endswith(_WARC_SUFFIXES)
        }
        warc_offsets = {
            name: data_offset(file, member)
            for name, member in warcs.items()
            if member.method == STORED
        }
        if warcs and not indexes:
            raise ArchiveError("it has no index")

        for index in indexes:
            chunks = stream_member(file, index)
            lines = _iter_lines(
                inflate(chunks, zlib.MAX_WBITS | 16)
                if index.name.endswith(".gz")
                else chunks
            )
            for entry in (
                parse_index_line(line)
                for line in lines
                if line.strip() and not line.startswith(b"!")
            ):
                name, offset, length = (
                    basename(entry["filename"]),
                    int(entry["offset"]),
                    int(entry["length"]),
                )
                if (
                    name not in warc_offsets
                    or not 0 <= offset <= offset + length <= warcs[name].stored_bytes
                ):
                    raise ArchiveError(
                        f"bytes {offset} to {offset + length} of {name} are not stored uncompressed"
                    )
                yield package, entry.get("url"), entry.get("mime"), warc_offsets[
                    name
                ] + offset, length


def _read_indexes(batches: Batches) -> Batches:
    packages = (
        package for batch in batches for package in batch["package"].to_pylist()
    )
    entries = (entry for package in packages for entry in _iter_index_entries(package))
    while entry_batch := list(islice(entries, INDEX_BATCH_SIZE)):
        yield _to_record_batch(entry_batch, _INDEX_COLUMNS)


def read_index(
    spark: SparkSession, folder: str, pattern: str = f"*{{{PACKAGE_SUFFIX},.zip}}"
) -> DataFrame:
    """Return one row per indexed record in a folder's packages: `package`, `url`, `mime`, `offset` and `length`.

    Indexes are in CDXJ format and may be deflated or gzipped. A folder with no packages returns no rows. If a package
    is corrupt, has no index, or applies ZIP compression to its WARC files, the job fails with an error naming it.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    packages = files.select(col("_metadata.file_path").alias("package"))
    return map_arrow(packages, _read_indexes, _spark_schema(_INDEX_COLUMNS))


def _coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (start, end) byte ranges so that each group can be fetched in one read of bounded size."""
    request = []
    for start, end in ranges:
        if request and (
            start - request[-1][1] > MAX_GAP_BYTES
            or end - request[0][0] > MAX_READ_BYTES
        ):
            yield request
            request = []
        request.append((start, end))
    yield request


def _parse_record_row(data: bytes) -> tuple:
    record = parse_record(data)
    get_field = record.fields.get
    page_id = record.fields.get(PAGE_ID_FIELD.lower(), "")
    return (
        get_field("warc-record-id"),
        get_field("warc-type"),
        int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        get_field("warc-target-uri"),
        get_field("warc-date"),
        get_field("warc-payload-digest"),
        get_field("warc-refers-to"),
        None if get_field("warc-type") == REVISIT else record.payload,
    )


def _read_ranges(batches: Batches) -> Batches:
    entries = (entry for batch in batches for entry in zip(*batch.to_pydict().values()))
    for package, package_entries in groupby(entries, itemgetter(0)):
        with _open_package(package) as file:
            for request in _coalesce_ranges(
                (offset, offset + length) for _, offset, length in package_entries
            ):
                base_offset = request[0][0]
                data = file.read_at(
                    max(end for _, end in request) - base_offset, base_offset
                )
                yield _to_record_batch(
                    [
                        _parse_record_row(data[start - base_offset : end - base_offset])
                        for start, end in request
                    ],
                    _RECORD_COLUMNS,
                )


def read_records(entries: DataFrame) -> DataFrame:
    """Read the WARC records referenced by index entries from `read_index`.

    The columns are `record_id`, `record_type`, `page_id`, `url`, `date`, `stated_digest`, `refers_to_record` and the
    binary `payload`. Missing fields are null, as is the payload of a revisit record.
    """
    ranges = entries.select("package", "offset", "length")
    # Set the partition count explicitly, or Spark would size tasks by the small index rows rather than the records.
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = ranges.repartition(
        num_partitions, "package", floor(col("offset") / MAX_READ_BYTES)
    )
    return map_arrow(
        partitioned.sortWithinPartitions("package", "offset"),
        _read_ranges,
        _spark_schema(_RECORD_COLUMNS),
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's `columns` from its original record, and add the original's `page_id` as `refers_to`.

    The columns can be the payload itself or, preferably, values derived from it. They are null for a revisit whose
    original is not in `records`. Other records are unchanged, with a null `refers_to`.
    """
    records = materialize(records.drop("refers_to"), "records")
    is_revisit = col("record_type").eqNullSafe(REVISIT)
    revisits = records.filter(is_revisit).drop(*columns)
    non_revisits = records.filter(~is_revisit)

    originals = non_revisits.select("record_id", "page_id", *columns).toDF(
        "refers_to_record", "refers_to", *columns
    )
    originals = originals.join(
        revisits.select("refers_to_record").distinct(), "refers_to_record", "left_semi"
    )
    originals = first_per_key(originals, ["refers_to_record"], ["refers_to"])
    resolved = salted_join(
        revisits, originals, "refers_to_record", "left", spread_by=["record_id"]
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)
