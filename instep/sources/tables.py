"""Raw input tables, stored in one directory as files or subdirectories named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from instep.files import exists, empty_dataframe, size_of, stamp_of

SCOPE_FIELDS = "household_id BIGINT, server STRING, item_type STRING"
COPY_FIELDS = f"{SCOPE_FIELDS}, local_id STRING"
PLAYBACK_FIELDS = (
    "watched_date BIGINT, watched_progress DOUBLE, watched_position_ticks BIGINT, "
    "is_favorite BOOLEAN"
)

SCHEMAS = {
    "households": """
        household_id BIGINT, sync_interval_mins INT, full_sync_interval_mins INT,
        started_at TIMESTAMP""",
    "media_servers": """
        household_id BIGINT, server STRING, url STRING, user_name STRING, users_json STRING,
        write_status INT""",
    "stored_copies": f"""
        {COPY_FIELDS}, name STRING, series_name STRING, season_name STRING, imdb_id BIGINT,
        tmdb_id BIGINT, tvdb_id BIGINT, runtime BIGINT, {PLAYBACK_FIELDS}, last_seen BIGINT""",
    "sync_cursors": f"{SCOPE_FIELDS}, last_sync BIGINT",
    "fetches": """
        fetch_id BIGINT, household_id BIGINT, cycle_no INT, server STRING, item_type STRING,
        since BIGINT, page_size INT, started_at TIMESTAMP, error_kind STRING""",
    "item_pages": "fetch_id BIGINT, start_index BIGINT, landed_at TIMESTAMP, body STRING",
    "item_feed": f"""
        arrival_id BIGINT, {SCOPE_FIELDS}, received_at TIMESTAMP, local_id STRING, name STRING,
        series_name STRING, season_name STRING, runtime BIGINT,
        provider_ids STRUCT<imdb STRING, tmdb STRING, tvdb STRING>,
        user_data STRUCT<
            last_played_date STRING, played_percentage DOUBLE, playback_position_ticks BIGINT,
            is_favorite BOOLEAN, play_count BIGINT, played BOOLEAN>""",
    "deliveries": f"""
        delivery_id BIGINT, {COPY_FIELDS}, cycle_started_at TIMESTAMP, sent_at TIMESTAMP,
        {PLAYBACK_FIELDS}, status_code INT""",
    "audit_log": f"""
        audit_id BIGINT, {COPY_FIELDS}, change_date BIGINT, new_watched_date BIGINT,
        new_watched_progress DOUBLE, new_watched_position_ticks BIGINT, new_is_favorite BOOLEAN""",
    "webhook_calls": """
        call_id BIGINT, household_id BIGINT, ts TIMESTAMP, event_source STRING,
        http_method STRING, x_forwarded_for STRING, x_real_ip STRING, remote_addr STRING""",
    "request_log": """
        request_id BIGINT, household_id BIGINT, server STRING, ts TIMESTAMP, http_method STRING,
        url STRING, status_code INT, duration_s DOUBLE, error_kind STRING""",
    "operation_log": """
        operation_id BIGINT, household_id BIGINT, ts TIMESTAMP, operation_name STRING,
        duration_s DOUBLE, ok BOOLEAN""",
    "daemon_runs": "run_id BIGINT, household_id BIGINT, started_at TIMESTAMP, stopped_at TIMESTAMP",
    "server_items": f"""
        change_id BIGINT, {COPY_FIELDS}, changed_at TIMESTAMP, removed BOOLEAN, name STRING,
        series_name STRING, season_name STRING, runtime BIGINT,
        provider_ids STRUCT<imdb STRING, tmdb STRING, tvdb STRING>,
        user_data STRUCT<
            last_played_date TIMESTAMP, played_percentage DOUBLE, playback_position_ticks BIGINT,
            is_favorite BOOLEAN>""",
}


@dataclass(frozen=True)
class InputFolder:
    """Reads the input tables in a directory using their fixed schemas.

    Rows are returned as is, including duplicates; each operator deduplicates after selecting the
    columns it needs.
    """

    spark: SparkSession
    path: str

    def read(self, table: str) -> DataFrame:
        """Read the full table."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            f"{self.path}/{table}.parquet"
        )

    def read_or_empty(self, table: str) -> DataFrame:
        """Read the table, or return no rows if it is missing (e.g. the store before the first sync)."""
        if exists(self.spark, f"{self.path}/{table}.parquet"):
            return self.read(table)
        return empty_dataframe(self.spark, SCHEMAS[table])

    def size_of(self, table: str) -> int:
        """Return the total size of the table's files in bytes, or 0 if it is missing."""
        path = f"{self.path}/{table}.parquet"
        return size_of(self.spark, path) if exists(self.spark, path) else 0

    def stamp_of(self, *tables: str) -> list[int]:
        """Return a fingerprint of each table for change detection, without opening any files."""
        return [
            stamp_of(self.spark, f"{self.path}/{table}.parquet") for table in tables
        ]

    def pages(self) -> DataFrame:
        """Read ``item_pages``, repartitioning if there are too few partitions for the available cores.

        Page bodies compress so well that one small file can take seconds of JSON decoding.
        """
        pages = self.read_or_empty("item_pages")
        parallelism = self.spark.sparkContext.defaultParallelism
        if pages.rdd.getNumPartitions() * 2 > parallelism:
            return pages
        return pages.repartition(parallelism, "fetch_id", "start_index")

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream, oldest file first."""
        reader = self.spark.readStream.schema(SCHEMAS[table])
        if table == "item_pages":
            reader = reader.option("recursiveFileLookup", True)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream rejects a plain file path, but a glob can match a file or a directory.
        return reader.parquet(f"{self.path}/{{{table}.parquet}}")
