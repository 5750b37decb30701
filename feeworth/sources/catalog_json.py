"""Parser for the raw scheme catalogue: pages of JSON arrays whose keys vary in case and whitespace."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeworth.errors import InputError
from feeworth.functions.parsing import parse_json, strip
from feeworth.operators.balance import with_pushdown_barrier
from feeworth.session import materialize, observe_metrics

KNOWN_KEYS = ["schemecode", "schemename", "isin"]
PAGE_ORDER_COLUMNS = ("page_id", "entry_no")


def catalog_entries(pages: DataFrame) -> DataFrame:
    """Parse pages into one typed row per array element, validating and materializing in a single pass.

    A skipped page would look like closed schemes, so a malformed page raises an `InputError` naming it.
    `extra_keys` lists each element's unknown keys, so that upstream schema drift is visible.
    """
    first_error = F.min_by(
        _invalid_page_message(pages),
        F.when(F.col("listings").isNull(), F.col("page_id")),
    )
    parsed_pages, observation = observe_metrics(
        with_pushdown_barrier(pages, listings=_parse_listings()).drop("body"),
        complaint=first_error,
    )
    entries = materialize(_extract_typed_entries(parsed_pages))
    if observation.get["complaint"]:
        raise InputError(observation.get["complaint"])
    return entries


def _extract_typed_entries(parsed_pages: DataFrame) -> DataFrame:
    exploded_df = parsed_pages.select(
        "page_id", F.posexplode("listings").alias("entry_no", "listing")
    ).withColumns(
        {
            "keys": F.transform(F.map_keys("listing"), lambda key: F.lower(strip(key))),
            "values": F.map_values("listing"),
        }
    )
    return exploded_df.select(
        "page_id",
        "entry_no",
        _parse_scheme_code(_get_field("schemecode")).alias("schemecode"),
        _get_field("schemename").cast("string").alias("schemename"),
        _get_field("isin").cast("string").alias("isin"),
        F.array_join(
            F.sort_array(F.array_except("keys", F.lit(KNOWN_KEYS))), ","
        ).alias("extra_keys"),
    )


def _parse_listings() -> Column:
    """Parse the page body as a JSON array of objects, or return null if it is anything else."""
    parsed = F.array(parse_json("body", "ARRAY<MAP<STRING, VARIANT>>"))
    return F.get(
        F.filter(
            parsed, lambda page: F.forall(page, lambda listing: listing.isNotNull())
        ),
        0,
    )


def _invalid_page_message(pages: DataFrame) -> Column:
    page_name = F.col("path" if "path" in pages.columns else "page_id").cast("string")
    return F.concat(
        F.lit("Catalogue page "),
        page_name,
        F.lit(" is not a valid JSON array of objects."),
    )


def _get_field(key: str) -> Column:
    return F.get("values", F.array_position("keys", key).cast("int") - 1)


def _parse_scheme_code(value: Column) -> Column:
    """Cast a JSON integer or digit string to BIGINT, returning null for other values or on overflow."""
    json_type = F.schema_of_variant(value)
    text = value.cast("string")
    is_code = (json_type == "BIGINT") | (
        (json_type == "STRING") & text.rlike(r"\A\d+\z")
    )
    return F.when(is_code, text.try_cast("bigint"))
