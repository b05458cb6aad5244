"""Writing reply bodies out as files."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiretable.functions.text import media_type
from wiretable.plans.reply_reports import status_col


def _write_files(folder: str, suffix: str):
    """Per task: write each body to ``<folder>/<part>/<response_id><suffix>`` and list it.

    The last three digits of the id name the part, so no folder holds all files. Paths depend only on the response id, so a rerun overwrites the same files.
    The folder may be any filesystem pyarrow can open (local, HDFS, object stores).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        is_uri = re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", folder)
        filesystem, root = fs.FileSystem.from_uri(folder) if is_uri else (fs.LocalFileSystem(), folder)
        parts: set[str] = set()
        for batch in batches:
            ids = batch.column("response_id").to_pylist()
            bodies = batch.column("body").to_pylist()
            paths = []
            for rid, body in zip(ids, bodies):
                part = f"{rid % 1000:03d}"
                if part not in parts:
                    filesystem.create_dir(f"{root.rstrip('/')}/{part}", recursive=True)
                    parts.add(part)
                path = f"{root.rstrip('/')}/{part}/{rid}{suffix}"
                with filesystem.open_output_stream(path) as out:
                    out.write(body)
                paths.append(f"{folder.rstrip('/')}/{part}/{rid}{suffix}")
            yield pa.RecordBatch.from_arrays(
                [batch.column("response_id"), pa.array(paths, pa.string()), batch.column("n_bytes"), batch.column("body_md5")],
                names=["response_id", "path", "n_bytes", "body_md5"],
            )

    return run


def save_binary_bodies(replies: DataFrame, out_dir: str, media: str = "image/png", suffix: str = ".png") -> DataFrame:
    """Write every 200 body of the given media type to its own file; list what was written.

    Size and digest are computed on the JVM; only id and body go to the writer. The
    listing is stored next to the files and returned, so reading it again writes nothing.
    """
    rows = replies.filter(
        (status_col() == 200) & F.col("response.body").isNotNull()
        & (media_type(F.col("response.content_type")) == media)
    ).select(
        "response_id",
        F.col("response.body").alias("body"),
        F.length("response.body").cast("bigint").alias("n_bytes"),
        F.md5("response.body").alias("body_md5"),
    )
    files = os.path.join(out_dir, "files")
    listing = rows.mapInArrow(_write_files(files, suffix), "response_id bigint, path string, n_bytes bigint, body_md5 string")
    listing_path = os.path.join(out_dir, "listing")
    listing.write.mode("overwrite").parquet(listing_path)
    return replies.sparkSession.read.parquet(listing_path)
