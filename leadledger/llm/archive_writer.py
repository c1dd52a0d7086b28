"""Write web pages as WARC records in ZIP packages that follow the WACZ layout.

A package contains one WARC file (gzipped per record, with no ZIP compression), a sorted CDXJ index and a manifest.
Tasks write through PyArrow, so the output folder can be on any file system it supports that all executors share.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)

from leadledger.llm.columns import clean_text, nulls_last_key
from leadledger.llm.warc_records import (
    PAGE_ID_FIELD,
    format_index_line,
    format_record,
    target_uri,
)
from leadledger.operators.arrow_tasks import Batches, map_arrow
from leadledger.operators.skew import lookup_join
from leadledger.sources.files import ensure_folder, full_uri, list_folder
from leadledger.sources.tables import store_table
from leadledger.sources.workspace import materialize, scratch_folder

PACKAGE_SUFFIX = ".wacz"
# Cap the records per package, because its index is sorted in memory.
PACKAGE_RECORDS = 100_000
WRITE_BATCH_SIZE = 256
GZIP_LEVEL = 3

_WARC_NAME = "data.warc.gz"


@dataclass(frozen=True)
class _PackageWriter:
    folder_uri: str
    captured_at: datetime
    package_bytes: int

    def _record_id(self, *key_parts: object) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((self.folder_uri, *key_parts))).urn}>"

    def _record(self, page: dict, location: tuple[str, int]) -> bytes:
        """Serialize a page as a WARC record.

        A response that has revisits derives its record ID from the payload digest, so the revisits can compute it too.
        All other records derive their ID from their location.
        """
        date = f"{self.captured_at:%Y-%m-%dT%H:%M:%SZ}"
        original = page["original"]
        is_revisit = page["payload"] is None
        fields = {
            "WARC-Record-ID": self._record_id(
                *((page["digest"],) if original and not is_revisit else location)
            ),
            "WARC-Date": date,
            "WARC-Target-URI": target_uri(page["url"]),
            "WARC-Payload-Digest": f"sha256:{page['digest']}",
            PAGE_ID_FIELD: page["page_id"],
        }
        if is_revisit:
            fields["WARC-Refers-To"] = self._record_id(page["digest"])
            fields["WARC-Refers-To-Target-URI"] = target_uri(original["url"])
            fields["WARC-Refers-To-Date"] = date
        return format_record(fields, page["payload"], page["payload_bytes"])

    def _records(
        self, pages: Iterator[dict], package_name: str, index_lines: list[str]
    ) -> Iterator[bytes]:
        """Yield gzipped records until the package is full, appending a line to `index_lines` for each."""
        offset = 0
        timestamp = f"{self.captured_at:%Y%m%d%H%M%S}"
        for page in pages:
            record = gzip.compress(
                self._record(page, (package_name, offset)), GZIP_LEVEL, mtime=0
            )
            index_fields = {
                "mime": "warc/revisit" if page["payload"] is None else "text/html",
                "status": 200,
                "digest": f"sha256:{page['digest']}",
                "filename": _WARC_NAME,
                "offset": offset,
                "length": len(record),
            }
            index_lines.append(
                format_index_line(target_uri(page["url"]), timestamp, **index_fields)
            )
            yield record
            offset += len(record)
            if offset >= self.package_bytes or len(index_lines) == PACKAGE_RECORDS:
                return

    def _write_package(self, pages: Iterator[dict], package_name: str) -> int:
        """Write a package to a hidden temporary file, move it into place and return its record count.

        Retries are idempotent: a retried task produces the same packages and overwrites them in full.
        """
        file_system, folder = FileSystem.from_uri(self.folder_uri)
        temp_path = f"{folder}/.{package_name}.{uuid.uuid4().hex}"
        index_lines = []
        with file_system.open_output_stream(
            temp_path, None, 1 << 20
        ) as stream, zipfile.ZipFile(stream, "w") as package:
            resources = [
                _add_member(
                    package,
                    f"archive/{_WARC_NAME}",
                    self._records(pages, package_name, index_lines),
                )
            ]
            resources.append(
                _add_member(
                    package, "indexes/index.cdxj", sorted(map(str.encode, index_lines))
                )
            )
            manifest = {"profile": "data-package", "resources": resources}
            _add_member(package, "datapackage.json", [json.dumps(manifest).encode()])
        file_system.move(temp_path, f"{folder}/{package_name}")
        return len(index_lines)

    def write(self, batches: Batches) -> Batches:
        slices = (
            batch.slice(start, WRITE_BATCH_SIZE)
            for batch in batches
            for start in range(0, len(batch), WRITE_BATCH_SIZE)
        )
        pages = chain.from_iterable(rows.to_pylist() for rows in slices)
        for package_number, first_page in enumerate(pages):
            package_name = f"part-{TaskContext.get().partitionId():06}-{package_number:04}{PACKAGE_SUFFIX}"
            num_records = self._write_package(chain([first_page], pages), package_name)
            yield pa.record_batch(
                {
                    "package": [f"{self.folder_uri}/{package_name}"],
                    "records": [num_records],
                }
            )


def _add_member(package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    """Write a ZIP member uncompressed, to allow range reads, and return its manifest entry."""
    entry = zipfile.ZipInfo(path)
    digest = hashlib.sha256()
    with package.open(entry, "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            digest.update(chunk)
    return {
        "name": path.split("/")[-1],
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": entry.file_size,
    }


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    captured_at: datetime = datetime(1970, 1, 1),
    min_revisit_bytes: int = 100,
    package_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per row into an empty folder, and return each `package` with its number of `records`.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the smallest ID is written as a response, and the rest as revisits with no payload.
    IDs are integers, nulls sort last, and ties are broken by the smaller URL. Rows that are identical in all three
    columns repeat the same record. Other columns are ignored, and an empty input produces no packages.

    Only digests are aggregated. The pages themselves are not shuffled unless there are too many duplicate digests to
    broadcast, in which case heavily duplicated payloads are spread across tasks to avoid skew.

    Args:
        captured_at: UTC capture time written to every record, since the input rows have no timestamp.
        package_bytes: Size at which a task rolls over to a new package.
    """
    spark = pages.sparkSession
    if list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    payload = coalesce(col(html_column).cast("binary"), lit(b""))
    rows = pages.select(
        col(id_column).cast("long").alias("page_id"),
        clean_text(url_column).alias("url"),
        payload.alias("payload"),
        octet_length(payload).alias("payload_bytes"),
        sha2(payload, 256).alias("digest"),
    )
    sort_key = struct(nulls_last_key("page_id").alias("order"), "url")
    writer = _PackageWriter(
        full_uri(spark, ensure_folder(spark, folder)), captured_at, package_bytes
    )

    with scratch_folder(spark, "archives") as scratch_dir:
        dedup_candidates = rows.filter(col("payload_bytes") >= min_revisit_bytes)
        digests = store_table(
            dedup_candidates.select("page_id", "url", "digest"), scratch_dir, "digests"
        )
        groups = digests.groupBy("digest").agg(
            F.min(sort_key).alias("original"), count("*").alias("copies")
        )
        originals = store_table(
            groups.filter(col("copies") > 1).drop("copies"), scratch_dir, "originals"
        )

        records = lookup_join(
            rows,
            originals,
            "digest",
            "left",
            spread_by=["page_id", "url"],
            keys_like=digests,
        )
        is_response = col("original").isNull() | (sort_key == col("original"))
        records = records.withColumn("payload", when(is_response, col("payload")))
        sorted_records = records.sortWithinPartitions("page_id", "url", "digest")
        return materialize(
            map_arrow(sorted_records, writer.write, "package string, records long"),
            "packages",
        )
