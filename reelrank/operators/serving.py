"""The scoring endpoint and its client, implemented as jobs over tables of JSON bodies.

Every function expects one row per ``request_id``. Requests may also have a ``_shard`` column, the
partition id assigned by the client. Responses preserve it so that Spark knows a request, its
records and its response are co-partitioned and can be joined without a shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions import payloads
from reelrank.functions.numbers import parse_int64
from reelrank.functions.vectors import dot, rounded_score
from reelrank.limits import estimate_sort_partitions
from reelrank.model import FactorModel
from reelrank.operators.joins import join_lookup
from reelrank.operators.scoring import score_pairs, vector_lookup
from reelrank.operators.signatures import Signature
from reelrank.operators.tiles import hash_to_block
from reelrank.scratch import checkpoint_measured

log = logging.getLogger(__name__)

RECORDS_PER_REQUEST = 50
HTTP_OK = 200
HTTP_BAD_REQUEST = 400

_SHARD = "_shard"

Endpoint = Callable[[DataFrame], DataFrame]


class ServingResult(NamedTuple):
    """A client's predictions (``user_id, movie_id, prediction``) and failed calls."""

    predictions: DataFrame
    failures: DataFrame


def build_request_batches(
    candidates: DataFrame, batch_size: int = RECORDS_PER_REQUEST
) -> DataFrame:
    """Split each user's ``movie_ids`` into numbered batches, each with a JSON ``body``."""
    batch_count = F.ceil(F.size("movie_ids") / batch_size).cast("int")
    start = (F.col("batch_no") - 1) * batch_size + 1
    batch = F.slice("movie_ids", start, batch_size).alias("movie_ids")
    return (
        candidates.withColumn(
            "batch_no",
            F.explode(F.when(batch_count > 0, F.sequence(F.lit(1), batch_count))),
        )
        .select("user_id", "batch_no", batch, *_shard_key(candidates))
        .withColumn(
            "body", payloads.build_request_body(F.col("user_id"), F.col("movie_ids"))
        )
    )


def record_ids(record: Column) -> list[Column]:
    """Extract ``user_id`` and ``movie_id`` from a parsed record. Invalid ids become null."""
    return [
        parse_int64(record[payloads.USER_KEY]).alias("user_id"),
        parse_int64(record[payloads.MOVIE_KEY]).alias("movie_id"),
    ]


def explode_records(requests: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per record: ``record_no, record, user_id, movie_id``.

    A request without records yields one row with a null ``record_no``; ``is_readable``
    distinguishes an empty list from a malformed body.
    """
    passthrough_cols = [name for name in requests.columns if name != "body"]
    return (
        requests.select(
            *passthrough_cols,
            payloads.parse_request_records(F.col("body")).alias("records"),
        )
        .withColumn("is_readable", F.col("records").isNotNull())
        .select(
            *passthrough_cols,
            "is_readable",
            F.posexplode_outer("records").alias("record_no", "record"),
        )
        .withColumn("record_no", F.col("record_no") + 1)
        .select("*", *record_ids(F.col("record")))
    )


def validate_requests(
    requests: DataFrame, signature: Signature = Signature()
) -> DataFrame:
    """Return each record's parsed ids and its first rejection reason, if any.

    An id is invalid if it cannot be cast to its type in the signature. A malformed body is
    reported once, as record 0.
    """
    record = F.col("record")
    is_malformed = ~F.col("is_readable")
    reason = F.when(is_malformed, "bad_body")
    for entity, key in (("user", payloads.USER_KEY), ("movie", payloads.MOVIE_KEY)):
        if key in signature.required:
            is_invalid = (
                F.col(f"{entity}_id").try_cast(signature.required[key]).isNull()
            )
            reason = reason.when(record[key].isNull(), f"missing_{entity}")
            reason = reason.when(is_invalid, f"bad_{entity}")
    return (
        explode_records(requests)
        .filter(is_malformed | F.col("record_no").isNotNull())
        .fillna({"record_no": 0})
        .select(
            "request_id",
            "record_no",
            "user_id",
            "movie_id",
            reason.alias("reject_reason"),
        )
    )


def score_requests(requests: DataFrame, model: FactorModel) -> DataFrame:
    """Return ``request_id, predictions, scored_count``, with one prediction per record, in order.

    Invalid and cold-start records get a null prediction, so positions stay aligned. For a
    malformed body, ``predictions`` itself is null.
    """
    keys = _call_keys(requests)
    bodies = requests.select(*keys, "body")
    if vector_lookup(model, "user").can_be_broadcast():
        records = explode_records(bodies).drop("record")
        scored = score_pairs(records, model, keep_cold=True, is_costly=True)
    else:
        scored = _score_record_groups(_group_consecutive_user_records(bodies), model)
    indexed_prediction = F.when(
        F.col("record_no").isNotNull(), F.struct("record_no", "prediction")
    )
    ordered_predictions = F.sort_array(F.collect_list(indexed_prediction))["prediction"]
    return scored.groupBy(*keys).agg(
        F.when(F.max("is_readable"), ordered_predictions).alias("predictions"),
        F.count("prediction").cast("int").alias("scored_count"),
    )


def model_endpoint(model: FactorModel) -> Endpoint:
    """Create an endpoint that maps ``request_id, body`` to ``request_id, http_status, body``."""

    def handle_requests(requests: DataFrame) -> DataFrame:
        predictions = F.col("predictions")
        return score_requests(requests, model).select(
            *_call_keys(requests),
            F.when(predictions.isNull(), HTTP_BAD_REQUEST)
            .otherwise(HTTP_OK)
            .alias("http_status"),
            payloads.build_response_body(predictions).alias("body"),
        )

    return handle_requests


def classify_call_outcome(
    has_request: Column, has_response: Column, records: Column
) -> Column:
    """Return a call's first failure reason or ``ok``. Reads ``http_status`` and ``predictions``."""
    return (
        F.when(~has_request, "no_request")
        .when(~has_response, "no_response")
        .when(~F.col("http_status").eqNullSafe(HTTP_OK), "failed")
        .when(records.isNull(), "bad_request")
        .when(F.col("predictions").isNull(), "no_predictions")
        .when(F.size(records) != F.size("predictions"), "wrong_length")
        .otherwise("ok")
    )


def score_through_endpoint(
    candidates: DataFrame, endpoint: Endpoint, batch_size: int = RECORDS_PER_REQUEST
) -> ServingResult:
    """Send each user's ``movie_ids`` to the endpoint in batches and match predictions by position.

    Positional matching is only valid when a call succeeds with one prediction per record. Any
    other call yields no predictions; it is logged and listed in ``failures``.

    Candidates are repartitioned by user before being exploded into records, with the shard count
    based on the total record count.
    """
    checkpointed, input_metrics = checkpoint_measured(
        candidates, records=F.sum(F.array_size("movie_ids"))
    )
    shard_count = estimate_sort_partitions(
        checkpointed.sparkSession, input_metrics["records"] or 0
    )
    # A nullable shard would add a null filter to one side of the join, preventing shuffle reuse.
    shard = F.coalesce(hash_to_block("user_id", shard_count), F.lit(0))
    sharded = checkpointed.withColumn(_SHARD, shard).repartitionById(
        shard_count, _SHARD
    )
    batches = build_request_batches(sharded, batch_size).withColumn(
        "request_id", F.struct("user_id", "batch_no")
    )
    responses = endpoint(batches.select("request_id", "body", _SHARD))
    join_keys = _call_keys(responses)
    parsed_responses = responses.select(
        *join_keys,
        "http_status",
        F.lit(True).alias("answered"),
        payloads.parse_response_predictions(F.col("body")).alias("predictions"),
    )
    outcome = classify_call_outcome(
        F.lit(True), F.col("answered").isNotNull(), F.col("movie_ids")
    )
    is_ok = F.col("outcome") == "ok"
    calls, call_metrics = checkpoint_measured(
        batches.join(parsed_responses.hint("shuffle_hash"), join_keys, "left").select(
            "user_id", "batch_no", "movie_ids", "predictions", outcome.alias("outcome")
        ),
        sent=F.count("*"),
        failed=F.count_if(~is_ok),
    )
    level = logging.WARNING if call_metrics["failed"] else logging.INFO
    log.log(
        level,
        "%(failed)d of %(sent)d calls failed or had the wrong length",
        call_metrics,
    )
    pairs = F.inline(F.arrays_zip("movie_ids", "predictions")).alias(
        "movie_id", "prediction"
    )
    return ServingResult(
        calls.filter(is_ok).select("user_id", pairs),
        calls.filter(~is_ok).select("user_id", "batch_no", "outcome"),
    )


def _shard_key(rows: DataFrame) -> list[str]:
    return [_SHARD] if _SHARD in rows.columns else []


def _call_keys(calls: DataFrame) -> list[str]:
    return ["request_id", *_shard_key(calls)]


def _group_consecutive_user_records(requests: DataFrame) -> DataFrame:
    """Group consecutive records of the same user into one row: ``first_no, user_id, movie_ids``.

    A request without records yields one row of nulls, as in :func:`explode_records`.
    """
    keys = _call_keys(requests)
    records = F.col("records")
    starts = F.col("starts")

    def mark_group_start(record: Column, index: Column) -> Column:
        is_same_user = record[payloads.USER_KEY].eqNullSafe(
            F.get(records, index - 1)[payloads.USER_KEY]
        )
        return F.when((index == 0) | ~is_same_user, index)

    def build_group(start: Column, group_index: Column) -> Column:
        length = F.coalesce(F.get(starts, group_index + 1), F.size(records)) - start
        movie_ids = F.transform(
            F.slice(records, start + 1, length), lambda r: record_ids(r)[1]
        )
        user_id, _ = record_ids(F.get(records, start))
        return F.struct(
            (start + 1).alias("first_no"), user_id, movie_ids.alias("movie_ids")
        )

    return (
        requests.select(
            *keys, payloads.parse_request_records(F.col("body")).alias("records")
        )
        .withColumn("starts", F.array_compact(F.transform(records, mark_group_start)))
        .withColumns(
            {
                "is_readable": records.isNotNull(),
                "runs": F.transform(starts, build_group),
            }
        )
        .select(*keys, "is_readable", F.inline_outer("runs"))
    )


def _score_record_groups(runs: DataFrame, model: FactorModel) -> DataFrame:
    """Return one ``prediction`` row per record when user vectors are too large to broadcast.

    Each group of records stays a single row while it is joined to its user vector and
    repartitioned back to its request. Exploding it afterwards keeps per-record rows out of both
    shuffles.
    """
    runs, metrics = checkpoint_measured(
        runs,
        records=F.sum(F.array_size("movie_ids")),
        shards=F.max(F.col(_SHARD) + 1 if _shard_key(runs) else F.lit(0)),
    )
    with_user_vectors = join_lookup(
        runs, vector_lookup(model, "user"), "user_id", "left"
    )
    if metrics["shards"]:
        repartitioned = with_user_vectors.repartitionById(metrics["shards"], _SHARD)
    else:
        partition_count = estimate_sort_partitions(
            runs.sparkSession, metrics["records"] or 0
        )
        repartitioned = with_user_vectors.repartition(partition_count, "request_id")
    records = repartitioned.select(
        "*", F.posexplode_outer("movie_ids").alias("index", "movie_id")
    )
    movie_keys = runs.select(F.explode_outer("movie_ids").alias("movie_id"))
    return join_lookup(
        records, vector_lookup(model, "movie"), "movie_id", "left", movie_keys
    ).select(
        *_call_keys(runs),
        "is_readable",
        (F.col("first_no") + F.col("index")).alias("record_no"),
        rounded_score(dot("user_vector", "movie_vector", model.shape.rank)).alias(
            "prediction"
        ),
    )
