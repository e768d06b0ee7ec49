"""Landed API pages: one row per fetched page, its body a JSON array of records.

Bodies are decoded with explicit schemas, never inferred.  Everything here is a
per-row expression over the page table, so decoding runs in the scan's stage
with no shuffle, however many pages there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchmart.functions import parse_id
from matchmart.schemas import API_PAGES, ENTITIES


END_OF_BODY = "matchmart end of body"


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """The landed page table at ``path`` under its declared schema."""
    return spark.read.schema(API_PAGES).parquet(path)


def element_count(body: Column | str = "body") -> Column:
    """Number of elements when the body is exactly one JSON array, else NULL.

    Empty or blank text, broken or truncated JSON, objects, scalars, null and an
    array with anything but white space after it all give NULL; ``[]`` gives 0.

    JSON functions stop reading at the end of the first value.  So the body is
    also read as a member of an object: text after the array then either breaks
    the object or changes its keys.
    """
    b = F.col(body) if isinstance(body, str) else body
    wrapped = F.concat(F.lit('{"body":'), b, F.lit(f',"{END_OF_BODY}":0}}'))
    whole = F.json_object_keys(wrapped) == F.array(F.lit("body"), F.lit(END_OF_BODY))
    return F.when(whole, F.json_array_length(b))


def is_array_body(body: Column | str = "body") -> Column:
    return element_count(body).isNotNull()


def known_entity(entity: Column | str = "entity") -> Column:
    """True for the endpoints the loads handle, compared exactly (case matters)."""
    e = F.col(entity) if isinstance(entity, str) else entity
    return F.coalesce(e.isin(*ENTITIES), F.lit(False))


def _objects(body: Column) -> Column:
    """The elements of a JSON array as texts, NULL for those that aren't objects.

    Decoding drops the quotes of strings, so a string that reads like an object would
    pass for one.  Bodies that hold such a string are decoded once more with a mark in
    front of its brace.  No type is built from a record, so keys may repeat.
    """
    strings = T.ArrayType(T.StringType())
    texts = F.from_json(body, strings)
    marked = F.from_json(F.replace(body, F.lit('"{'), F.lit('"-{')), strings)
    told_apart = F.zip_with(texts, marked, lambda text, mark: F.when(mark.startswith("{"), text))
    return F.when(body.contains('"{'), told_apart).otherwise(
        F.transform(texts, lambda text: F.when(text.startswith("{"), text))
    )


def explode_elements(pages: DataFrame) -> DataFrame:
    """One row per element of each array body: page columns, ``position`` and ``element``.

    ``element`` is the record's JSON text; elements that aren't objects keep their row,
    with NULL, rather than failing the page.
    """
    return pages.where(is_array_body()).select(
        "page_id",
        "entity",
        "fetched_at",
        F.posexplode(_objects(F.col("body"))).alias("position", "element"),
    )


def member(element: Column | str, name: str, data_type: str = "string") -> Column:
    """A top-level value of a record given as JSON text; of a repeated key, the last value."""
    return F.from_json(element, f"{name} {data_type}").getField(name)


def parse_json_pages(pages: DataFrame) -> DataFrame:
    """One row per record of accepted pages: page_id, entity, position, record_id.

    ``record_id`` is the element's top-level ``id`` read as an integer from a
    number or digit string; NULL when missing, null, not an integer, or when the
    element is not an object.
    """
    elements = explode_elements(pages.where(known_entity()))
    return elements.select(
        "page_id",
        "entity",
        "position",
        parse_id(member("element", "id")).alias("record_id"),
    )


def check_payload_keys(pages: DataFrame, required: tuple[str, ...] = ("id", "name")) -> DataFrame:
    """Records of accepted pages lacking a required top-level key.

    Every record is examined, not a sample.  A key present with value null
    counts as present; an element that is not an object lacks all keys.
    ``missing`` lists the absent keys in the order of ``required``.
    """
    elements = explode_elements(pages.where(known_entity()))
    keys = F.json_object_keys("element")
    missing = F.filter(
        F.array(*[F.lit(k) for k in required]),
        lambda k: F.coalesce(~F.array_contains(keys, k), F.lit(True)),
    )
    return (
        elements.select("page_id", "entity", "position", missing.alias("missing"))
        .where(F.size("missing") > 0)
    )
