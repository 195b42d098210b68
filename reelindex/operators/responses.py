"""Parse the search service's responses to bulk requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.functions import literals
from reelindex.functions.strict_json import integer_or_null, string_or_null
from reelindex.operators.parsing import with_parsed_json
from reelindex.operators.skew import skew_join
from reelindex.workspace import materialize

THROTTLED_STATUS = 429

_BODY_TYPE = "struct<items:array<struct<index:struct<_id:variant,status:variant,error:variant>>>>"

# JSON-encoded ``error`` values that do not indicate a failure.
_EMPTY_ERRORS = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")


def _has_failed_expr(item: str) -> str:
    return f"coalesce(to_json({item}.error) NOT IN ({literals.string_list(_EMPTY_ERRORS)}), false)"


def _with_items(responses: DataFrame) -> DataFrame:
    """Add an ``items`` array, which is null for a malformed body. Invalid elements become null."""
    parsed_df = with_parsed_json(
        responses, "answer", "body", _BODY_TYPE, repeated_keys=True
    )
    return parsed_df.selectExpr("* EXCEPT (answer)", "answer.items.index AS items")


def _item_columns() -> list[str]:
    error_type, reason = (
        string_or_null(f"try_variant_get(item.error, '$.{key}')")
        for key in ("type", "reason")
    )
    return [
        "item_no",
        f"{string_or_null('item._id')} AS id",
        f"{integer_or_null('item.status')} AS status",
        f"{_has_failed_expr('item')} AS failed",
        f"{error_type} AS error_type",
        f"coalesce({string_or_null('item.error')}, {reason}) AS reason",
    ]


def explode_response_items(responses: DataFrame) -> DataFrame:
    """Explode well-formed responses to one row per item, keeping all columns except ``body``."""
    passthrough_cols = [column for column in responses.columns if column != "body"]
    return (
        _with_items(responses)
        .selectExpr(*passthrough_cols, "posexplode(items) AS (item_no, item)")
        .filter("item IS NOT NULL")
        .selectExpr(*passthrough_cols, *_item_columns())
    )


def find_response_errors(responses: DataFrame) -> DataFrame:
    """Find failed items and malformed responses in a single pass over a response log.

    A response is malformed unless its body is a single complete JSON object with an items array.
    Each malformed response yields one row where ``failed`` is false. Only those rows keep ``body``.
    """
    return (
        _with_items(responses)
        .withColumn("body", F.expr("if(items IS NULL, body, NULL)"))
        .filter("items IS NULL OR size(items) > 0")
        .selectExpr(*responses.columns, "posexplode_outer(items) AS (item_no, item)")
        .filter(f"item_no IS NULL OR {_has_failed_expr('item')}")
        .selectExpr(*responses.columns, *_item_columns())
    )


def count_response_items(responses: DataFrame) -> DataFrame:
    """Count total, failed and throttled items per response. Counts are null if it is malformed."""

    def count_items_expr(condition: str) -> str:
        return f"array_size(filter(items, item -> {condition}))"

    is_failed = _has_failed_expr("item")
    is_throttled = (
        f"{is_failed} AND {integer_or_null('item.status')} = {THROTTLED_STATUS}"
    )
    return _with_items(responses).selectExpr(
        "received_at",
        f"{count_items_expr('item IS NOT NULL')} AS item_count",
        f"{count_items_expr(is_failed)} AS failed",
        f"{count_items_expr(is_throttled)} AS throttled",
    )


def find_unresolved_failures(responses: DataFrame, films: DataFrame) -> DataFrame:
    """Return documents whose latest load attempt failed, with the recommended ``action``.

    Throttling and server errors are transient, so those documents should be retried. Other errors
    are permanent and need manual review. Failures for deleted films can be dropped.
    """
    attempts_df = materialize(
        explode_response_items(responses)
        .filter("id IS NOT NULL")
        .selectExpr(
            "id",
            "struct(received_at, response_id, item_no) AS moment",
            "failed",
            "status",
            "error_type",
        )
    )
    last_success_df = (
        attempts_df.filter("NOT failed")
        .groupBy("id")
        .agg(F.expr("max(moment) AS accepted"))
    )
    unresolved_df = (
        skew_join(attempts_df.filter("failed"), last_success_df, "id", "left")
        .filter("accepted IS NULL OR moment > accepted")
        .groupBy("id")
        .agg(
            F.expr("max(struct(moment, status, error_type)) AS last"),
            F.expr("count(*) AS failures"),
        )
    )
    return unresolved_df.join(
        films.selectExpr("id", "true AS film_exists"), "id", "left"
    ).selectExpr(
        "id",
        "last.status",
        "last.error_type",
        "last.moment.received_at AS failed_at",
        "failures",
        f"""CASE WHEN film_exists IS NULL THEN 'drop'
            WHEN last.status = {THROTTLED_STATUS} OR last.status >= 500 THEN 'resend'
            ELSE 'review' END AS action""",
    )
