"""Read and write WACZ web archives: ZIP files holding WARC files as stored members, plus their CDXJ indexes.

Archives are read without extracting them: parse the ZIP directories, join the index entries to the members they
reference, then fetch the records by byte range. This lets many tasks read a single large archive in parallel.
Tasks open files through PyArrow, so paths must be absolute paths on a shared mount or URIs that PyArrow supports.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    format_string,
    from_json,
    inline,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    sha1,
    some,
    struct,
    substring_index,
    unhex,
)

from tickerloom.llm.expressions import null_to_empty
from tickerloom.llm.frames import sparse_join
from tickerloom.llm.text_arrays import iter_text_chunks
from tickerloom.llm.warc_records import (
    GZIP_WBITS,
    decode_record,
    encode_record,
    format_index_line,
)
from tickerloom.llm.zip_directory import DEFLATED, STORED, zip_members
from tickerloom.session import materialize

ARCHIVE_BYTES = 1 << 30
ARCHIVE_RECORDS = 200_000
SPLIT_BYTES = 4 << 20

_READ_BYTES = 1 << 20
_MAX_SKIPPED_BYTES = 1 << 16
_WARC_NAME = "data.warc.gz"
_INDEX_LINE = r"(?md)^[^!\s]\S* \S+ (\{.*)$"
_RECORD_COLUMNS = {
    "page_id": "long",
    **dict.fromkeys(
        ["url", "record_type", "record_id", "refers_to_record", "payload_digest"],
        "string",
    ),
    "payload": "binary",
}


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a PyArrow filesystem and path. Spark leaves URIs unescaped, but PyArrow expects percent-encoding."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe="/:@")
    )


def _write_archive(
    path: str, pages: Iterator[dict], captured_at: dt.datetime, max_bytes: int
) -> int:
    """Write `pages` to one archive until it reaches the size or record limit, and return the number written."""
    fs, fs_path = _resolve_file_system(path)
    fs.create_dir(fs_path.rpartition("/")[0])
    index_lines, offset, warc_hash = [], 0, hashlib.sha256()
    with fs.open_output_stream(fs_path, None, _READ_BYTES) as file, zipfile.ZipFile(
        file, "w"
    ) as archive:
        with archive.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as warc:
            for page in pages:
                warc.write(record := encode_record(page, captured_at))
                warc_hash.update(record)
                index_lines.append(
                    format_index_line(
                        page["url"], captured_at, _WARC_NAME, offset, len(record)
                    )
                )
                offset += len(record)
                if offset >= max_bytes or len(index_lines) >= ARCHIVE_RECORDS:
                    break
        index = gzip.compress(
            "".join(sorted(index_lines)).encode(), compresslevel=1, mtime=0
        )
        archive.writestr("indexes/index.cdx.gz", index)
        resources = [
            {
                "name": name.rpartition("/")[2],
                "path": name,
                "hash": f"sha256:{digest.hexdigest()}",
                "bytes": size,
            }
            for name, digest, size in zip(
                archive.namelist(),
                (warc_hash, hashlib.sha256(index)),
                (offset, len(index)),
            )
        ]
        package = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        archive.writestr("datapackage.json", json.dumps(package), zipfile.ZIP_DEFLATED)
    return len(index_lines)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: dt.datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a record for each row of `pages` (page_id, url, html), and return each `archive` with its `n_records`.

    The payload is the UTF-8 encoded html, or empty if null. Payloads of at least `min_revisit_bytes` are deduplicated:
    the row with the largest page_id is written as a response and the rest as revisits. Null IDs sort lowest, and rows
    tied for the largest ID are all responses. A null ID or URL is omitted from the header. Other columns are ignored.
    Large pages are never split across records, and an empty input produces no archives.

    Each task attempt writes its own files, and only files from attempts that Spark accepted are returned. Use the
    result as the archive manifest: after an executor failure, `output_dir` may also contain orphaned files.
    """
    payload = null_to_empty("html").cast("binary")
    records = pages.select("page_id", "url", payload.alias("payload"))
    records = records.withColumns(
        {"sha1": unhex(sha1("payload")), "size": length("payload")}
    )
    digests = materialize(
        records.filter(col("size") >= min_revisit_bytes).drop("payload")
    )
    originals = materialize(
        digests.groupBy("sha1")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
        .select(
            "sha1",
            col("original.page_id").alias("original_id"),
            col("original.url").alias("original_url"),
        )
    )
    revisits = materialize(
        digests.join(originals, "sha1").filter(
            ~col("page_id").eqNullSafe(col("original_id"))
        )
    )
    responses = sparse_join(
        records, revisits.select("page_id", "sha1"), ["page_id", "sha1"], "left_anti"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for chunk in iter_text_chunks(batches, _READ_BYTES, "payload")
            for row in chunk.to_pylist()
        )
        for first_row in rows:
            path = f"{output_dir}/{uuid.uuid4().hex}.wacz"
            n_records = _write_archive(
                path, chain([first_row], rows), captured_at, archive_bytes
            )
            yield pa.RecordBatch.from_pydict(
                {"archive": [path], "n_records": [n_records]}
            )

    all_records = responses.unionByName(revisits, allowMissingColumns=True)
    return materialize(
        all_records.mapInArrow(write_partition, "archive string, n_records long")
    )


def find_archives(
    spark: SparkSession, input_dir: str, pattern: str = "*.wacz"
) -> DataFrame:
    """Recursively list the `archive` paths under `input_dir` without reading file contents."""
    files = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.select(col("path").alias("archive"))


@contextmanager
def _open_archive(archive: str) -> Iterator[pa.NativeFile]:
    fs, fs_path = _resolve_file_system(archive)
    with fs.open_input_file(fs_path) as file:
        try:
            yield file
        except (ValueError, zlib.error) as error:
            raise ValueError(f"Cannot read {archive}: {error}") from error


def list_members(archives: DataFrame) -> DataFrame:
    """Return one row per ZIP member with its archive, name, compression method, data_offset and stored_bytes."""

    def parse_directories(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for archive in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            with _open_archive(archive) as file:
                if members := [
                    {"archive": archive, **member._asdict()}
                    for member in zip_members(file)
                ]:
                    yield pa.RecordBatch.from_pylist(members)

    paths = _repartition_work(archives.select("archive").dropna(), "archive").distinct()
    schema = (
        "archive string, name string, method long, data_offset long, stored_bytes long"
    )
    return paths.mapInArrow(parse_directories, schema)


def _repartition_work(work: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count so AQE won't coalesce partitions that are small but expensive to process."""
    spark = work.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return work.repartition(n_partitions, *keys)


def _inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Yield decompressed chunks from one or more concatenated compressed streams."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)


def _read_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the text of each index member in chunks split on line boundaries."""
    for member in chain.from_iterable(batch.to_pylist() for batch in batches):
        with _open_archive(member["archive"]) as file:
            start, end = (
                member["data_offset"],
                member["data_offset"] + member["stored_bytes"],
            )
            chunks = (
                file.read_at(min(_READ_BYTES, end - offset), offset)
                for offset in range(start, end, _READ_BYTES)
            )
            if member["method"] not in (STORED, DEFLATED):
                raise ValueError(
                    f"The index {member['name']} is neither stored nor deflated."
                )
            chunks = (
                _inflate(chunks, -zlib.MAX_WBITS)
                if member["method"] == DEFLATED
                else chunks
            )
            chunks = (
                _inflate(chunks, GZIP_WBITS)
                if member["name"].endswith(".gz")
                else chunks
            )
            partial_line = b""
            for chunk in chain(chunks, [b"\n"]):
                lines, _, partial_line = (partial_line + chunk).rpartition(b"\n")
                yield pa.record_batch(
                    [[member["archive"]], [lines.decode(errors="replace")]],
                    ["archive", "lines"],
                )


def locate_records(archives: DataFrame) -> DataFrame:
    """Return each indexed record's `archive` and `url`, with its byte `offset` and `length` in the ZIP file.

    Filter the result to read a subset of records. To avoid silent data loss, the job fails if an archive has WARC
    files but no index, or if an index references a missing or compressed member.
    """
    members = materialize(list_members(archives))
    is_index = col("name").rlike(r"\.cdxj?(\.gz)?$")
    is_warc = col("name").rlike(r"\.warc(\.gz)?$")
    unindexed = (
        members.groupBy("archive")
        .agg((some(is_warc) & ~some(is_index)).alias("lacks"))
        .filter("lacks")
    )
    if unindexed_row := unindexed.first():
        raise ValueError(
            f"Cannot read {unindexed_row['archive']}: it has no CDXJ index."
        )

    entry_schema = "url string, filename string, offset string, length string"
    entries = (
        members.filter(is_index)
        .transform(_repartition_work, "archive", "name")
        .mapInArrow(_read_indexes, "archive string, lines string")
        .select(
            "archive",
            explode(regexp_extract_all("lines", lit(_INDEX_LINE))).alias("json"),
        )
        .select("archive", inline(array(from_json("json", entry_schema))))
    )
    stored_warcs = members.filter(is_warc & (col("method") == STORED))
    stored_warcs = stored_warcs.select(
        "archive", substring_index("name", "/", -1).alias("filename"), "data_offset"
    )
    member_error = raise_error(
        format_string(
            "Cannot read %s: %s is not a stored member.", "archive", "filename"
        )
    )
    return (
        entries.withColumn("filename", substring_index("filename", "/", -1))
        .join(stored_warcs, ["archive", "filename"], "left")
        .select(
            "archive",
            "url",
            (coalesce("data_offset", member_error) + col("offset").cast("long")).alias(
                "offset"
            ),
            col("length").cast("long").alias("length"),
        )
    )


def _read_split(places: pa.Table) -> pa.Table:
    """Read the records in one split of an archive, coalescing nearby byte ranges into a single read."""
    places = places.sort_by("offset")
    starts = places["offset"].to_numpy()
    lengths = places["length"].to_numpy()
    gap_indices = (
        np.flatnonzero(starts[1:] - (starts + lengths)[:-1] > _MAX_SKIPPED_BYTES) + 1
    )
    records = []
    with _open_archive(places["archive"][0].as_py()) as file:
        for ranges in np.split(
            np.column_stack([starts, starts + lengths]), gap_indices
        ):
            base_offset = int(ranges.min())
            data = file.read_at(int(ranges.max()) - base_offset, base_offset)
            records += [
                decode_record(data[start:end])
                for start, end in (ranges - base_offset).tolist()
            ]
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.Table.from_pylist(
        records,
        pa.schema({name: types[dtype] for name, dtype in _RECORD_COLUMNS.items()}),
    )


def read_records(places: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the records at the locations returned by `locate_records`, in splits of about `split_bytes`.

    The columns are page_id, url, record_type, record_id, refers_to_record, payload_digest (base32 SHA-1) and
    payload, which is null for a revisit. A corrupt record fails the job with an error naming its archive.
    """
    splits = places.select(
        "archive", "offset", "length", floor(col("offset") / split_bytes).alias("split")
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _RECORD_COLUMNS.items())
    return (
        _repartition_work(splits, "archive", "split")
        .groupBy("archive", "split")
        .applyInArrow(_read_split, schema)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Populate each revisit's `columns` from the response it references, adding that page_id as `refers_to`.

    Pass `payload` to restore the content, or pass columns derived from it to avoid shuffling the payload.
    """
    records = materialize(records)
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = records.filter(~is_revisit).select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        *columns,
    )
    referenced_ids = records.filter(is_revisit).select("refers_to_record").distinct()
    responses = materialize(
        sparse_join(responses, referenced_ids, ["refers_to_record"], "inner").distinct()
    )
    resolved = (
        records.filter(is_revisit)
        .drop("refers_to", *columns)
        .join(responses, "refers_to_record", "left")
    )
    return (
        records.filter(~is_revisit)
        .drop("refers_to")
        .unionByName(resolved, allowMissingColumns=True)
    )
