"""Archive the latest response for each feed to support offline, reproducible loads.

A feed is identified by venue, symbol and granularity. Its response body is stored verbatim at
``<archive>/venue=<venue>/feed=<symbol>@<granularity>.json``, with all three values URL-encoded.
Names that exceed the file name length limit are split across subdirectories.
"""

import posixpath
import sys
import uuid
from collections.abc import Iterator
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
    url_encode,
    xxhash64,
)

from chandlery.functions.json_text import is_json
from chandlery.functions.time import utc_literal
from chandlery.operators.dedupe import deduplicate
from chandlery.schema import SERIES_KEY
from chandlery.sources.payloads import http_succeeded
from chandlery.storage.files import Location, to_arrow_uri

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FILE_STEM = "venue=%s/feed=%s@%s"
_FILE_PATTERN = r"/venue=([^/]*)/feed=([^/@]*)@([^/@]*)\.json$"
_MAX_SEGMENT_PATTERN = "[^/]{200}"
_SEGMENT_CONTINUATION = "/="


def archive_payloads(payloads: DataFrame, archive_path: str) -> int:
    """Overwrite each feed's file with its latest successful JSON response and return the count."""
    root = Location(payloads.sparkSession, archive_path)
    root.make_folder()
    latest_payloads = deduplicate(
        payloads.filter(http_succeeded() & is_json("body")),
        SERIES_KEY,
        [desc("fetched_at"), desc("payload_id")],
    )
    stem = format_string(_FILE_STEM, *map(url_encode, SERIES_KEY))
    name = concat(
        regexp_replace(stem, _MAX_SEGMENT_PATTERN, f"$0{_SEGMENT_CONTINUATION}"),
        lit(".json"),
    )
    file_counts = latest_payloads.select(name.alias("name"), "body").mapInArrow(
        partial(_save_files, to_arrow_uri(root.qualified())), "files long"
    )
    return file_counts.agg(F.sum("files")).first()[0] or 0


def read_archive(
    spark: SparkSession, archive_path: str, feed_keys: DataFrame | None = None
) -> DataFrame:
    """Return one row per archived feed, with the file contents in ``body``.

    If ``feed_keys`` is given, read only those feeds and raise ``FileNotFoundError`` if any of them
    is missing from the archive.
    """
    files = spark.read.format("binaryFile").load(
        archive_path, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    path = replace("path", lit(_SEGMENT_CONTINUATION))
    key_columns = [
        url_decode(regexp_extract(path, _FILE_PATTERN, group)).alias(column)
        for group, column in enumerate(SERIES_KEY, start=1)
    ]
    body = col("content").cast("string").alias("body")
    documents = files.filter(path.rlike(_FILE_PATTERN)).select(*key_columns, body)
    if feed_keys is None:
        return documents
    missing_feed = (
        feed_keys.select(*SERIES_KEY).join(documents, list(SERIES_KEY), "anti").first()
    )
    if missing_feed:
        raise FileNotFoundError(
            f"{archive_path} has no file for the feed {tuple(missing_feed)}"
        )
    return documents.join(feed_keys, list(SERIES_KEY), "semi")


def to_payloads(documents: DataFrame, batch_id: str, fetched_at: datetime) -> DataFrame:
    """Convert archived documents to a single batch of payloads for the loader."""
    return documents.select(
        xxhash64(*SERIES_KEY).alias("payload_id"),
        lit(batch_id).alias("batch_id"),
        *SERIES_KEY,
        utc_literal(fetched_at).alias("fetched_at"),
        lit(None).cast("string").alias("url"),
        lit(200).alias("http_status"),
        "body",
    )


def _save_files(
    archive_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each body to its own file and yield the file count for each batch.

    Spark's text writer is unsuitable because it cannot set file names and appends a newline.
    Each file is written to a temporary path and then renamed, so failed tasks are safe to retry.
    """
    fs, root = FileSystem.from_uri(archive_uri)
    for batch in batches:
        paths = [f"{root}/{name}" for name in batch["name"].to_pylist()]
        for directory in set(map(posixpath.dirname, paths)):
            fs.create_dir(directory)
        for path, body in zip(paths, batch["body"]):
            temp_path = f"{posixpath.dirname(path)}/_{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as stream:
                stream.write(body.as_buffer())
            fs.move(temp_path, path)
        yield pa.RecordBatch.from_pydict({"files": [batch.num_rows]})
