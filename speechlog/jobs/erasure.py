"""Client data erasure: copy every table without the specified clients' records."""

from collections.abc import Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit, regexp_extract_all

from speechlog.functions import event
from speechlog.plans.broadcasting import broadcast_if_small, lookup_join
from speechlog.session import run_concurrently
from speechlog.sources.datasets import load, get_table_path
from speechlog.sources.tables import publish
from speechlog.sources.workspace import IntermediateTables

# Tables with a client_ip column, each mapped to a column that spreads rows to avoid client skew.
_CLIENT_TABLE_KEYS = {
    "speech_events": "request_id",
    "api_calls": "call_id",
    "audio_downloads": "download_id",
}


def erase_clients(
    spark: SparkSession, addresses: Sequence[str], data: str, output: str
) -> DataFrame:
    """Copy the tables in a data directory, excluding records for the given client IP addresses.

    Removes the clients' events, calls and downloads, the associated replies and clips, and any raw
    files and log lines that contain one of the addresses in double quotes. All deletions are
    derived from the unmodified input, so an interrupted run is safe to retry. Returns the erased
    and kept row counts for each table.
    """
    load_table = partial(load, spark, data)
    unique_ips = pa.array(set(addresses), pa.string())
    clients_to_erase = spark.createDataFrame(pa.table({"client_ip": unique_ips}))

    def join_clients(table_name: str, how: str) -> DataFrame:
        return lookup_join(
            load_table(table_name),
            clients_to_erase,
            ["client_ip"],
            _CLIENT_TABLE_KEYS[table_name],
            how,
        )

    def find_keys_with_quoted_ip(
        table_name: str, text_col: str, *keys: str
    ) -> DataFrame:
        quoted_value = explode(
            regexp_extract_all(text_col, lit('"([^"]*+)(?=")'))
        ).alias("client_ip")
        candidates = load_table(table_name).select(*keys, quoted_value)
        return lookup_join(
            candidates, clients_to_erase, ["client_ip"], keys[-1], "left_semi"
        ).select(*keys)

    delete_keys_by_table = {
        "engine_replies": join_clients("api_calls", "left_semi").select("call_id"),
        "audio_files": join_clients("speech_events", "left_semi").select(
            event.audio_name()
        ),
        "event_files": find_keys_with_quoted_ip("event_files", "content", "file_name"),
        "event_log_lines": find_keys_with_quoted_ip(
            "event_log_lines", "line", "log_name", "line_no"
        ),
    }

    def rewrite_table(table_name: str) -> DataFrame:
        source_df = load_table(table_name)
        with IntermediateTables() as tables:
            if table_name in delete_keys_by_table:
                delete_keys = broadcast_if_small(
                    tables.write(delete_keys_by_table[table_name].distinct())
                )
                retained_df = source_df.join(
                    delete_keys, delete_keys.columns, "left_anti"
                )
            else:
                retained_df = join_clients(table_name, "left_anti")
            published_df = publish(
                retained_df.select(*source_df.columns),
                get_table_path(output, table_name),
            )
        kept_count = col("kept_rows")
        erased_count = (source_df.agg(count("*")).scalar() - kept_count).alias(
            "erased_rows"
        )
        counts_df = published_df.agg(count("*").alias("kept_rows"))
        return counts_df.select(
            lit(table_name).alias("store"), erased_count, kept_count
        )

    rewrite_tasks = [
        partial(rewrite_table, table_name)
        for table_name in [*delete_keys_by_table, *_CLIENT_TABLE_KEYS]
    ]
    return reduce(DataFrame.union, run_concurrently(spark, *rewrite_tasks))
