"""Input table readers. Each table is a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.literals import create_literal_df
from reelrank.model import FactorTables, ModelShape
from reelrank.operators.cold_start import cold_start_filter

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, epoch_s bigint",
    "rating_updates": (
        "update_id bigint, user_id bigint, movie_id bigint, rating double, epoch_s bigint, "
        "received_at timestamp_ntz"
    ),
    "movies": "movie_id bigint, title string, genres string",
    "movie_tags": "user_id bigint, movie_id bigint, tag string, epoch_s bigint",
    "landing_lines": "file_name string, line_no bigint, line_text string",
    "user_factors": "user_id bigint, model_version bigint, features array<float>",
    "movie_factors": "movie_id bigint, model_version bigint, features array<float>",
    "training_runs": (
        "run_id string, experiment string, search_id bigint, run_seq int, run_name string, "
        "started_at timestamp_ntz, factor_rank string, reg_param string, max_iter string, "
        "dataset string, rmse double"
    ),
    "model_versions": (
        "model_name string, model_version string, run_id string, created_at timestamp_ntz"
    ),
    "alias_changes": (
        "change_id bigint, model_name string, alias_name string, model_version string, "
        "set_at timestamp_ntz"
    ),
    "serving_requests": "request_id bigint, received_at timestamp_ntz, body string",
    "serving_responses": (
        "request_id bigint, responded_at timestamp_ntz, http_status int, body string"
    ),
}

# Cap the micro-batch size, and never skip a file because of an old modification time.
STREAM_OPTIONS = {"maxBytesPerTrigger": 64 * 1024**3, "maxFileAge": "36500d"}


class Inputs:
    """Reads the tables in a directory with explicit schemas to avoid schema inference jobs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read the table's files as a streaming DataFrame."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(**STREAM_OPTIONS)
        # Use a glob so that the path can be either a single file or a directory.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def silver(self) -> DataFrame:
        """Return ``ratings`` with the cold-start filter applied."""
        return cold_start_filter(self.table("ratings"))

    def updates(self) -> DataFrame:
        """Return ``rating_updates`` deduplicated by ``update_id``."""
        return self.table("rating_updates").dropDuplicates(["update_id"])

    def requests(self) -> DataFrame:
        """Return ``serving_requests`` deduplicated by ``request_id``."""
        return self.table("serving_requests").dropDuplicates(["request_id"])

    def responses(self) -> DataFrame:
        """Return ``serving_responses`` deduplicated by ``request_id``."""
        return self.table("serving_responses").dropDuplicates(["request_id"])

    def factors(self, shapes: dict[int, ModelShape] | None = None) -> FactorTables:
        """Return the user and movie factors of all model versions."""
        return FactorTables(
            self.table("user_factors"), self.table("movie_factors"), shapes
        )

    def movie_factors(self) -> FactorTables:
        """Return all versions with empty user factors, for jobs that only need movie factors."""
        empty_users = create_literal_df(self.spark, SCHEMAS["user_factors"], [])
        return FactorTables(empty_users, self.table("movie_factors"))
