"""Read and write the download folder, which holds one multi-line JSON file per contest."""

import uuid
from collections.abc import Callable, Iterator
from urllib.parse import urlencode

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from drawhouse.sources.filesystem import HadoopPath

# Hadoop file system schemes and config keys, mapped to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}
_MOUNT_POINTS = {"file": "", "dbfs": "/dbfs"}
_S3_SETTINGS = {
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.endpoint.region": "region",
}


def read_draw_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's .json files into the save log schema, with a null `save_id`."""
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(folder)
    )
    # Coalesce, because Spark's 4 MB file open cost yields one task per 32 of these small files.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, files_df.rdd.getNumPartitions() // 128
    )
    return files_df.coalesce(num_partitions).selectExpr(
        "cast(NULL AS bigint) AS save_id",
        "substring_index(path, '/', -1) AS file_name",
        "modificationTime AS saved_at",
        "cast(content AS string) AS body",
    )


def to_arrow_uri(uri: str, get_setting: Callable[[str], str | None]) -> str:
    """Convert a Hadoop URI to an Arrow URI. Credentials come from the executor's environment."""
    scheme, _, location = uri.partition(":")
    if scheme in _MOUNT_POINTS:
        return _MOUNT_POINTS[scheme] + location
    scheme = _ARROW_SCHEMES.get(scheme, scheme)
    key_map = _S3_SETTINGS if scheme == "s3" else {}
    options = urlencode(
        {
            arrow_key: value
            for key, arrow_key in key_map.items()
            if (value := get_setting(key))
        }
    )
    return f"{scheme}:{location}?{options}".removesuffix("?")


def write_draw_folder(saves_df: DataFrame, folder: str) -> int:
    """Write each row's `body` to `<contest_number>.json` and return the number of files.

    Spark's writers cannot set file names, so each task writes its files directly. Each file is
    written to a temporary path and renamed once complete, and task retries are idempotent.
    """
    output_path = HadoopPath(saves_df.sparkSession, folder)
    output_path.make_folder()
    uri = to_arrow_uri(output_path.uri(), output_path.setting)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
        for batch in batches:
            for contest_number, body in zip(batch["contest_number"], batch["body"]):
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(body.as_buffer())
                filesystem.move(temp_path, f"{root}/{contest_number}.json")
            yield pa.record_batch({"written": [batch.num_rows]})

    counts_df = saves_df.select("contest_number", "body").mapInArrow(
        write_files, "written bigint"
    )
    return counts_df.selectExpr("coalesce(sum(written), 0)").first()[0]
