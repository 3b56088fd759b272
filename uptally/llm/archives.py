"""Write and read deterministic, sharded WARC archives.

The same pages produce byte-identical files, regardless of the cluster or input partitioning.
A task writes each file under a temporary name and renames it to one that contains its checksum, so
retried and speculative tasks are idempotent. The manifest is committed last, also by rename.
Readers rely only on the manifest, so they never see a partially written archive.
"""

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    sha1,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from uptally.folders import Folder, escape_glob
from uptally.llm.records import (
    CaptureKey,
    build_warcinfo_record,
    build_page_record,
    read_records,
)
from uptally.llm.rows import compute_range_bounds, range_partition_id, sortable_id
from uptally.llm.tasks import SLICE_BYTES, map_batches, store
from uptally.operators.joins import null_safe_join
from uptally.session import parallelism

MANIFEST = "manifest"
MANIFEST_SCHEMA = "file string, bytes bigint, sha256 string, records bigint, first_page_id bigint, last_page_id bigint"
RECORD_SCHEMA = """
    page_id bigint, url string, record_type string, record_id string, payload binary, payload_bytes bigint,
    payload_digest string, refers_to bigint, file string"""
HEADER_BYTES = 500
# Split even small crawls into this many shards, subject to a minimum shard size of 1 MiB.
LEAST_SHARDS, LEAST_SHARD_BYTES = 64, 1 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    revisit_from_bytes: int | None = 0,
    file_bytes: int = 1_000_000_000,
    shard_bytes: int = 4_000_000_000,
) -> DataFrame:
    """Write a WARC record for each page (``page_id``, ``url``, ``html``) and return the manifest.

    Records are sorted by id into shards of at most about ``shard_bytes`` before compression. Each is
    a gzip member. Files roll over before exceeding ``file_bytes``, but always hold at least one page.
    ``date`` is the crawl timestamp written to every record.

    Identical payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the highest
    id (ties broken by URL) gets the response record and the others get revisit records. ``None``
    disables deduplication. Null html is written as an empty payload. Null ids sort first and are
    preserved, as are null and empty URLs. Duplicate rows each get a record. Other columns are ignored.

    An interrupted run is safe to retry. Raises ``FileExistsError`` if ``folder`` already has a manifest.
    """
    target = Folder(pages.sparkSession, folder)
    if target.has(MANIFEST):
        raise FileExistsError(f"{target.path} holds an archive already")
    payload = coalesce(col("html"), lit("")).cast("binary")
    digest = unhex(sha1(payload))
    rows = pages.select(
        col("page_id").cast("long"),
        "url",
        digest.alias("digest"),
        payload.alias("payload"),
    )
    payload_index = store(
        rows.withColumn("size", length("payload").cast("long")).drop("payload"),
        "payloads",
    )

    record_bytes = col("size") + HEADER_BYTES
    total_bytes = payload_index.agg(F.sum(record_bytes)).first()[0] or 0
    shard_bytes = min(shard_bytes, max(total_bytes / LEAST_SHARDS, LEAST_SHARD_BYTES))
    bounds = compute_range_bounds(
        payload_index, sortable_id("page_id"), record_bytes / shard_bytes
    )
    # Each deduplication marker sorts just before its page, so payloads are shuffled once and never joined.
    rows = rows.unionByName(
        _find_duplicate_payloads(payload_index, revisit_from_bytes),
        allowMissingColumns=True,
    )
    rows = rows.withColumn("shard", range_partition_id(sortable_id("page_id"), bounds))
    rows = rows.repartitionById(len(bounds) + 1, "shard")
    rows = rows.sortWithinPartitions(
        "shard", "page_id", "url", "digest", isnull("original")
    )

    write = partial(
        _write_shards,
        folder=target.path,
        date=date,
        file_bytes=file_bytes,
        schema=_ddl_to_arrow_schema(MANIFEST_SCHEMA),
    )
    staging_dir = f"_{MANIFEST}-{uuid.uuid4().hex}"
    map_batches(rows, write, MANIFEST_SCHEMA).write.json(f"{target.path}/{staging_dir}")
    target.rename(staging_dir, MANIFEST)
    return read_manifest(pages.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files of a committed archive, with their sizes, checksums and page id ranges."""
    return spark.read.schema(MANIFEST_SCHEMA).json(
        escape_glob(f"{folder}/{MANIFEST}"), mode="FAILFAST"
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the manifest's files and return one row per page record. A corrupt file fails the job.

    A revisit record has no ``payload``, but carries the size and digest of the original payload, and
    ``refers_to`` is the id of the page that stores it.
    """
    manifest = read_manifest(spark, folder)
    num_files, total_bytes = manifest.agg(count("*"), F.sum("bytes")).first()
    num_partitions = max(
        1, min(num_files, max(2 * parallelism(spark), (total_bytes or 0) >> 27))
    )
    read = partial(
        _read_files,
        folder=Folder(spark, folder).path,
        schema=_ddl_to_arrow_schema(RECORD_SCHEMA),
    )
    return map_batches(manifest.repartition(num_partitions), read, RECORD_SCHEMA)


def _find_duplicate_payloads(
    payload_index: DataFrame, min_bytes: int | None
) -> DataFrame:
    """Return a marker row for each page with a duplicated payload, pointing to the ``original`` that stores it."""
    eligible = payload_index.where(col("size") >= lit(min_bytes))
    original = F.max(struct("page_id", "url")).alias("original")
    originals = eligible.groupBy("digest").agg(original, count("*").alias("pages"))
    return null_safe_join(eligible, originals.where(col("pages") > 1), ["digest"]).drop(
        "size", "pages"
    )


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    file_bytes: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_file_system(folder)
    filesystem.create_dir(root)
    for shard, rows in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("shard")
    ):
        members = _iter_gzip_members(rows, date)
        file_index = 0
        next_member = next(members, None)
        while next_member:
            stem = f"pages-{shard:06d}-{file_index:05d}"
            temp_path = f"{root}/_{stem}-{uuid.uuid4().hex}"
            warcinfo = _compress(build_warcinfo_record(stem, date))
            checksum = hashlib.sha256(warcinfo)
            entry = {"records": 0, "first_page_id": next_member[0]}
            with filesystem.open_output_stream(
                temp_path, compression=None, buffer_size=SLICE_BYTES
            ) as stream:
                size = stream.write(warcinfo)
                while next_member and (
                    not entry["records"] or size + len(next_member[1]) <= file_bytes
                ):
                    size += stream.write(next_member[1])
                    checksum.update(next_member[1])
                    entry |= {
                        "records": entry["records"] + 1,
                        "last_page_id": next_member[0],
                    }
                    next_member = next(members, None)
            file_name = f"{stem}-{checksum.hexdigest()[:16]}.warc.gz"
            file_index = file_index + 1
            _commit(filesystem, temp_path, f"{root}/{file_name}")
            entry |= {"file": file_name, "bytes": size, "sha256": checksum.hexdigest()}
            yield pa.RecordBatch.from_pylist([entry], schema)


def _iter_gzip_members(
    rows: Iterable[dict], date: str
) -> Iterator[tuple[int | None, bytes]]:
    """Yield each page's id and compressed record from a shard's sorted pages and deduplication markers."""
    for key, group_rows in groupby(rows, itemgetter("page_id", "url", "digest")):
        capture = original = CaptureKey(*key)
        for row in group_rows:
            if row["original"]:
                original = CaptureKey(**row["original"], digest=capture.digest)
            else:
                record = build_page_record(
                    capture,
                    row["payload"],
                    date,
                    None if capture == original else original,
                )
                yield capture.page_id, _compress(record)
                capture = capture._replace(copy=capture.copy + 1)


def _commit(filesystem: fs.FileSystem, temp_path: str, final_path: str) -> None:
    """Move a temporary file into place, or delete it if the target exists (same checksum, so same bytes)."""
    if filesystem.get_file_info(final_path).type == fs.FileType.NotFound:
        filesystem.move(temp_path, final_path)
    else:
        filesystem.delete_file(temp_path)


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_file_system(folder)
    for entry in (row for batch in batches for row in batch.to_pylist()):
        rows, batch_bytes, record_count = [], 0, 0
        with filesystem.open_input_stream(
            f"{root}/{entry['file']}", compression="gzip"
        ) as stream:
            for record in read_records(io.BufferedReader(stream, SLICE_BYTES)):
                rows.append(record._asdict() | {"file": entry["file"]})
                batch_bytes, record_count = (
                    batch_bytes + record.payload_bytes + HEADER_BYTES,
                    record_count + 1,
                )
                if batch_bytes > SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
        if record_count != entry["records"]:
            raise ValueError(
                f"{entry['file']} holds {record_count} pages, but the manifest lists {entry['records']}"
            )
        yield pa.RecordBatch.from_pylist(rows, schema)


def _compress(record: bytes) -> bytes:
    return gzip.compress(record, compresslevel=6, mtime=0)


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path for Arrow. Hadoop uses different S3 schemes and does not URL-encode paths."""
    scheme, _, path = folder.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{quote(path, safe='/:@')}"
    )


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
