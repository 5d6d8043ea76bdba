"""Fetching source payloads listed in a manifest onto shared storage.

Each distinct url is fetched once by an executor (``mapInPandas`` over a
hash-partitioned manifest) and streamed in chunks to shared storage through
``pyarrow.fs`` (local paths, HDFS or object stores alike). Each run lands its
files in a folder of its own, with one folder for each source name, so Spark can
read all files of a source at once: a retried task rewrites its own file, and a
later run never touches an earlier one. The body is written
to a temporary name and renamed when complete. TLS is verified, every request
has a timeout, and the status, stored path, size and error are reported per
url rather than failing the job.
"""

from __future__ import annotations

import hashlib
import os
import urllib.parse
import urllib.request
import uuid

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = "name string, url string, format string, status int, path string, n_bytes bigint, error string"
_CHUNK = 1 << 20


def source_folder(run: str, name: str | None) -> str:
    """Where the run that landed in ``run`` keeps the files of a source."""
    return f"{run}/{urllib.parse.quote(name or '', safe='') or 'unnamed'}"


def _target(run: str, name: str | None, url: str, fmt: str | None) -> str:
    digest = hashlib.sha256(url.encode("utf-8")).hexdigest()[:32]
    return f"{source_folder(run, name)}/{digest}" + (f".{fmt}" if fmt else "")


def arrow_location(path: str) -> str:
    """A path as Spark writes it, in the form that Arrow's file systems take: plain if local, ``s3`` for ``s3a``."""
    scheme, colon, rest = path.partition(":")
    if colon and scheme == "file":
        return "/" + rest.lstrip("/")
    return f"s3:{rest}" if colon and scheme in ("s3a", "s3n") else path


def fetch_one(url: str, dest: str, timeout: float) -> tuple[int | None, int | None, str | None]:
    """Download ``url`` to ``dest``; return (status, bytes written, error)."""
    import pyarrow.fs as pafs

    place = arrow_location(dest)
    fs, path = pafs.FileSystem.from_uri(place) if "://" in place else (pafs.LocalFileSystem(), place)
    tmp = f"{path}.{uuid.uuid4().hex}.part"
    try:
        fs.create_dir(os.path.dirname(path), recursive=True)
        with urllib.request.urlopen(url, timeout=timeout) as response:
            status = getattr(response, "status", None)
            if status is None and urllib.parse.urlparse(url).scheme == "file":
                status = 200
            written = 0
            with fs.open_output_stream(tmp) as out:
                while True:
                    chunk = response.read(_CHUNK)
                    if not chunk:
                        break
                    out.write(chunk)
                    written += len(chunk)
        fs.move(tmp, path)
        return status, written, None
    except urllib.error.HTTPError as e:
        return e.code, None, f"HTTP {e.code}: {e.reason}"
    except Exception as e:
        try:
            fs.delete_file(tmp)
        except Exception:
            pass
        return None, None, f"{type(e).__name__}: {e}"


def fetch_urls(manifest: DataFrame, dest_dir: str, timeout: float = 60.0, partitions: int | None = None) -> DataFrame:
    """Fetch every distinct manifest url (columns ``name, url, format``) into ``dest_dir`` and report on each."""
    return _land(manifest.dropDuplicates(["url"]), dest_dir, timeout, partitions)[1]


def land_sources(manifest: DataFrame, dest_dir: str, timeout: float = 60.0) -> str:
    """Fetch the files of all sources (``name, url, format``) and return the run's folder; fails if one can't be had.

    ``source_folder`` tells where in it a source's files are.
    """
    run, report = _land(manifest.dropDuplicates(["name", "url"]), dest_dir, timeout, None)
    failed = report.where("path is null").select("url", "error").first()
    if failed is not None:
        raise OSError(f"could not fetch {failed.url}: {failed.error}")
    return run


def _land(manifest: DataFrame, dest_dir: str, timeout: float, partitions: int | None) -> tuple[str, DataFrame]:
    """The folder of a new run and its report, which is stored, so reading it again fetches nothing."""
    from areastats.session import ship_package

    spark = manifest.sparkSession
    ship_package(spark)
    urls = manifest.where(F.col("url").isNotNull()).select("name", "url", "format")
    n = partitions or spark.sparkContext.defaultParallelism
    run = f"{dest_dir.rstrip('/')}/{uuid.uuid4().hex}"

    def fetch(batches):
        for pdf in batches:
            out = []
            for name, url, fmt in zip(pdf["name"], pdf["url"], pdf["format"]):
                target = _target(run, name, url, fmt)
                status, size, error = fetch_one(url, target, timeout)
                out.append((name, url, fmt, status, target if error is None else None, size, error))
            yield pd.DataFrame(out, columns=["name", "url", "format", "status", "path", "n_bytes", "error"]).astype(
                {"status": "Int32", "n_bytes": "Int64"})

    urls.repartition(n, "url").mapInPandas(fetch, FETCH_SCHEMA).write.parquet(f"{run}/_report")
    return run, spark.read.parquet(f"{run}/_report")
