"""Access to the raw input tables.

The four inputs of the service live as Parquet tables in one folder:

* ``feed_rows``     - landed market-wide feed files, one row per CSV data line, cells as text.
* ``security_list`` - the securities name list, one row per CSV data line.
* ``history_files`` - stored per-security history CSV files as whole-file bytes.
* ``history_pages`` - saved result pages of the per-security history query.

Reading them only declares a scan: column pruning and filter pushdown are
left to the optimizer, so a job touching two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_ROWS = "feed_rows"
SECURITY_LIST = "security_list"
HISTORY_FILES = "history_files"
HISTORY_PAGES = "history_pages"

# Column lists of each input, in the order the jobs expect them.
TABLE_COLUMNS = {
    FEED_ROWS: ["file_name", "line_no", "data_date", "code", "level", "holders", "shares", "pct",
                "pct_header", "landed_at"],
    SECURITY_LIST: ["line_no", "stock_id", "stock_name"],
    HISTORY_FILES: ["path", "written_at", "content"],
    HISTORY_PAGES: ["page_id", "stock_id", "query_date", "fetched_at", "html"],
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one input table of ``tables_dir`` with its known columns."""
    return spark.read.parquet(table_path(tables_dir, name)).select(*TABLE_COLUMNS[name])


def landed_files(spark: SparkSession, schema: str, landing: str, max_files: int | None = None) -> DataFrame:
    """A stream of the parquet files that land in a folder, at most ``max_files`` in a batch."""
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)
