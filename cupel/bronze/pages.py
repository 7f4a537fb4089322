"""Parsing of fetched API pages into records and rejects, and sync completeness checks."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.keys import sortable_row_uuid
from cupel.operators.payloads import JSON_TEXT, with_json_object
from cupel.operators.shapes import explode_records, record


@dataclass(frozen=True)
class Feed:
    """A paginated API collection and the JSON key of the records array in each page."""

    name: str
    array_key: str
    needs_id: bool


USERS = Feed("users", "value", needs_id=True)
GROUPS = Feed("groups", "value", needs_id=True)
TICKETS = Feed("tickets", "tickets", needs_id=False)

_NEXT_LINK = "@odata.nextLink"


def filter_feed_pages(directory_pages: DataFrame, feed: Feed) -> DataFrame:
    """Return the directory pages that belong to the given feed."""
    return directory_pages.filter(F.col("stream_name") == feed.name)


def explode_page_elements(pages: DataFrame, feed: Feed) -> DataFrame:
    """Explode each page's array into one row per JSON ``element``; ``is_record`` flags objects.

    A page with no elements yields one row with a null ``element_index``. So does a malformed page,
    whose body is not a valid JSON object containing the array; its raw text is kept in ``bad_body``.
    """
    body, elements = F.col("body"), F.col("elements")
    return (
        _parse_pages(pages.dropDuplicates(["page_id"]), feed.array_key)
        .select(
            "page_id",
            "synced_at",
            F.isnull(elements).alias("is_bad_page"),
            F.when(F.isnull(elements), body).alias("bad_body"),
            "elements",
        )
        .select("*", F.posexplode_outer("elements").alias("element_index", "element"))
        .withColumn("is_record", F.expr("coalesce(startswith(element, '{'), false)"))
        .drop("elements")
    )


def select_pages(elements: DataFrame) -> DataFrame:
    """Return one row per source page from the output of ``explode_page_elements``."""
    return elements.filter("coalesce(element_index, 0) = 0").select(
        "page_id", "synced_at"
    )


def extract_records(elements: DataFrame, feed: Feed) -> DataFrame:
    """Return the elements that are JSON objects, each with a unique ``row_id``."""
    row_id = sortable_row_uuid(feed.name, F.col("page_id"), F.col("element_index"))
    return elements.filter("is_record").withColumn("row_id", row_id)


def extract_rejects(elements: DataFrame, feed: Feed) -> DataFrame:
    """Return malformed pages and invalid elements, with the rejection reason and raw text."""
    reason = F.when(F.col("is_bad_page"), "bad_page").when(
        ~F.col("is_record"), "not_an_object"
    )
    if feed.needs_id:
        reason = reason.when(F.isnull(_record_id()), "no_id")
    raw_text = F.coalesce("bad_body", "element")
    return (
        elements.filter("is_bad_page OR element_index IS NOT NULL")
        .select(
            "page_id",
            "synced_at",
            "element_index",
            reason.alias("reason"),
            raw_text.alias("text"),
        )
        .filter("reason IS NOT NULL")
    )


def audit_record_keys(elements: DataFrame) -> DataFrame:
    """Count missing and duplicate ids per sync of a feed, to check that id is a valid primary key."""
    return (
        elements.filter("element_index IS NOT NULL")
        .groupBy("synced_at", "is_record", _record_id().alias("id"))
        .agg(F.count("*").alias("copies"))
        .groupBy("synced_at")
        .agg(
            F.sum("copies").alias("elements"),
            F.expr("sum(if(is_record, 0, copies)) AS non_objects"),
            F.expr(
                "sum(if(is_record AND id IS NULL, copies, 0)) AS records_without_id"
            ),
            F.count("id").alias("distinct_ids"),
            F.expr("count_if(id IS NOT NULL AND copies > 1) AS repeated_ids"),
        )
    )


def check_sync_completeness(directory_pages: DataFrame) -> DataFrame:
    """Return page counts per directory sync, and whether every expected page was received.

    Each page has two pagination tokens: its own and the next page's. Grouping by token finds
    next-page tokens with no matching valid page, without traversing the pagination chain.
    """
    sync_keys = ["stream_name", "synced_at"]
    next_token = F.nullif(
        F.regexp_extract("next_link", r"\$skiptoken=([^&]*)", 1), F.lit("")
    )
    pages = _parse_pages(directory_pages, USERS.array_key).withColumns(
        {
            "size": F.array_size("elements"),
            "next_token": F.when(F.isnotnull("elements"), next_token),
        }
    )
    token_records = [
        record(token="skip_token", is_own=F.lit(True)),
        record(token="next_token", is_own=F.lit(False)),
    ]
    return (
        pages.dropDuplicates(["page_id"])
        .select(*sync_keys, "size", explode_records(token_records))
        .groupBy(*sync_keys, "token")
        .agg(
            F.expr("count_if(is_own AND size IS NOT NULL) AS good"),
            F.expr("count_if(is_own AND size IS NULL) AS bad"),
            F.expr("sum(size) FILTER (WHERE is_own) AS size"),
            F.expr("bool_or(NOT is_own AND token IS NOT NULL) AS is_announced"),
        )
        .groupBy(*sync_keys)
        .agg(
            F.sum("good").alias("good_pages"),
            F.sum("bad").alias("bad_pages"),
            F.zeroifnull(F.sum("size")).alias("elements"),
            F.expr("count_if(is_announced AND good = 0) AS missing_pages"),
            F.expr("bool_or(token IS NULL AND good > 0) AS has_first_page"),
        )
        .withColumn("is_complete", F.expr("has_first_page AND missing_pages = 0"))
        .drop("has_first_page")
    )


def _parse_pages(pages: DataFrame, array_key: str) -> DataFrame:
    """Parse each page body into ``next_link`` and ``elements`` (null for malformed pages)."""
    page_schema = f"struct<`{array_key}`: array<{JSON_TEXT}>, `{_NEXT_LINK}`: string>"
    parsed = with_json_object(pages, "body", page_schema, "page")
    return parsed.selectExpr(
        *pages.columns,
        f"page.`{array_key}` AS elements",
        f"page.`{_NEXT_LINK}` AS next_link",
    )


def _record_id() -> Column:
    return F.when(F.col("is_record"), F.from_json("element", "id string")["id"])
