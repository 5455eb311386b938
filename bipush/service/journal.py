"""A log of sent requests that can be queried with Spark.

The service never returns rows, so the journal is the only way to determine a table's contents. Each
request is one compressed JSON file. Row requests are partitioned by table and by that table's clear
count, so reading a table's current rows scans no other files and does not depend on timestamps.
"""

from __future__ import annotations

import hashlib
import json
import secrets
import time
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from bipush.functions.wire_types import build_delivered_schema
from bipush.service.protocol import BatchId, Columns, Request, Response, Target
from bipush.storage import Folder

_LOGGED_FIELDS = (
    StructField("request_id", LongType()),
    StructField("run_id", LongType()),
    StructField("task_no", IntegerType()),
    StructField("attempt", IntegerType()),
    StructField("batch_no", IntegerType()),
    StructField("sent_at", TimestampType()),
    StructField("duration_ms", IntegerType()),
    StructField("http_method", StringType()),
    StructField("url_path", StringType()),
    StructField("status", IntegerType()),
    StructField("status_text", StringType()),
    StructField("response_type", StringType()),
    StructField("response_body", StringType()),
)


def new_id() -> int:
    """Generate a random write or request ID that needs no coordination between nodes."""
    return secrets.randbits(63)


@dataclass(frozen=True)
class Journal:
    folder: Folder

    def record(
        self,
        request: Request,
        response: Response,
        batch_id: BatchId,
        attempt: int | None,
        sent_at: float,
    ) -> None:
        """Log a request that has just completed. The access token is never written."""
        entry = {
            "request_id": new_id(),
            **batch_id._asdict(),
            "attempt": attempt,
            "sent_at": datetime.fromtimestamp(sent_at, timezone.utc).isoformat(),
            "duration_ms": max(0, int((time.time() - sent_at) * 1000)),
            "http_method": request.method,
            "url_path": request.path,
            "status": response.status,
            "status_text": response.status_text,
            "response_type": response.media_type,
            "response_body": None if response.accepted else response.body,
        }
        folder = (
            self._since_clear(request.path)
            if request.adds_rows
            else self.folder / "control"
        )
        # The body is already JSON: embed it directly to avoid escaping and later unescaping it.
        prefix = json.dumps(entry).removesuffix("}") + ', "body": '
        parts = prefix.encode(), request.body or b"null", b"}"
        folder.write(f"{entry['request_id']}.json.zst", *parts, compression="zstd")
        if request.method == "DELETE" and response.accepted:
            clear_count = self._clears(request.path) + 1
            self._table_folder(request.path).write("_clears", str(clear_count).encode())

    def request_log(self, spark: SparkSession) -> DataFrame:
        """Return all requests, with the schema expected by ``bipush.audit``."""
        return _read_requests(spark, self.folder, StringType())

    def control_requests(self, spark: SparkSession) -> DataFrame:
        """Return the accepted list, create, schema update and clear requests."""
        return _filter_accepted(
            _read_requests(spark, self.folder / "control", StringType())
        )

    def row_requests(self, spark: SparkSession, columns: Columns = ()) -> DataFrame:
        """Return the accepted row requests for all tables, parsing ``rows`` with ``columns``."""
        return _read_accepted_rows(spark, self.folder / "rows", columns)

    def table_rows(
        self, spark: SparkSession, target: Target, only: Collection[str] | None = None
    ) -> DataFrame:
        """Return the rows delivered to a table since its last clear. Datetimes remain strings.

        Pass column names as ``only`` to avoid parsing the other columns.
        """
        columns = tuple(c for c in target.columns if only is None or c.name in only)
        requests_df = _read_accepted_rows(
            spark, self._since_clear(target.rows_path), columns
        )
        return requests_df.select(inline("rows"))

    def dataset_rows(self, spark: SparkSession, targets: Iterable[Target]) -> DataFrame:
        """Union each target's ``table_rows``, adding ``table_name``. Missing columns are null."""
        table_dfs = (
            self.table_rows(spark, target).select(
                lit(target.table).alias("table_name"), "*"
            )
            for target in targets
        )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), table_dfs
        )

    def _table_folder(self, rows_path: str) -> Folder:
        return (
            self.folder / "rows" / hashlib.sha256(rows_path.encode()).hexdigest()[:32]
        )

    def _clears(self, rows_path: str) -> int:
        return int(self._table_folder(rows_path).read("_clears") or 0)

    def _since_clear(self, rows_path: str) -> Folder:
        return self._table_folder(rows_path) / self._clears(rows_path)


def _read_requests(
    spark: SparkSession, folder: Folder, body_type: DataType
) -> DataFrame:
    schema = StructType([*_LOGGED_FIELDS, StructField("body", body_type)])
    # This separator never occurs in JSON, so each file is read as one line. With ``multiLine``, Spark
    # would re-serialize a compressed file's body instead of returning the raw text, rounding numbers.
    return spark.read.json(
        folder.create().uri,
        schema,
        mode="FAILFAST",
        lineSep="\x1e",
        recursiveFileLookup=True,
    )


def _filter_accepted(requests_df: DataFrame) -> DataFrame:
    return requests_df.filter(col("status").between(200, 299))


def _read_accepted_rows(
    spark: SparkSession, folder: Folder, columns: Columns
) -> DataFrame:
    body_type = StructType().add("rows", ArrayType(build_delivered_schema(columns)))
    return (
        _filter_accepted(_read_requests(spark, folder, body_type))
        .select("*", "body.rows")
        .drop("body")
    )
