"""Vault model definitions. Adding a vault only requires declaring a model like these."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.keys import blank_to_null, clean_name
from strongroom.functions.values import split_list
from strongroom.vault.hubs import Hub
from strongroom.vault.links import LinkEnd, Link
from strongroom.vault.model import Sources, VaultModel
from strongroom.vault.satellites import Attribute, Satellite

CHARACTER = Hub("character", {"characters": ("id",)})
LOCATION = Hub(
    "location",
    {"characters": ("origin_name", "location_name")},
    by_name=True,
    max_length=255,
)
SPECIES = Hub("species", {"characters": ("species",)}, by_name=True, max_length=255)
EPISODE = Hub("episode", {"appearances": ("episode",)})

# Attributes are listed in hashdiff order, with their maximum column lengths.
CHARACTER_DETAILS = Satellite(
    CHARACTER,
    "details",
    source="characters",
    key_columns=("id",),
    attributes=(
        Attribute("character_name", ("name",), 255),
        Attribute("status", ("status",), 100),
        Attribute("gender", ("gender",), 100),
        Attribute("type", ("type",), 255),
        Attribute("image", ("image",), 500),
        Attribute("character_url", ("url",), 500),
        Attribute("created", ("created",), 100),
        Attribute("episode", ("episode",)),
    ),
)
LOCATION_DETAILS = Satellite(
    LOCATION,
    "details",
    source="characters",
    key_columns=("origin_name", "location_name"),
    attributes=(
        Attribute("location_name", ("origin_name", "location_name"), 255, clean_name),
        Attribute(
            "location_url",
            ("origin_url", "location_url"),
            500,
            blank_to_null,
            pooled=True,
        ),
    ),
)

_CHARACTER_END = LinkEnd(CHARACTER, "id")
ORIGIN_LINK = Link(
    "character_origin", "characters", (_CHARACTER_END, LinkEnd(LOCATION, "origin_name"))
)
CURRENT_LOCATION_LINK = Link(
    "character_current_location",
    "characters",
    (_CHARACTER_END, LinkEnd(LOCATION, "location_name")),
)
SPECIES_LINK = Link(
    "character_species", "characters", (_CHARACTER_END, LinkEnd(SPECIES, "species"))
)
EPISODE_LINK = Link(
    "character_episode", "appearances", (_CHARACTER_END, LinkEnd(EPISODE, "episode"))
)

CHARACTER_VAULT = VaultModel(
    "character API",
    (
        CHARACTER,
        LOCATION,
        SPECIES,
        CHARACTER_DETAILS,
        LOCATION_DETAILS,
        ORIGIN_LINK,
        CURRENT_LOCATION_LINK,
        SPECIES_LINK,
    ),
)

# An extension that shares the character hub, so it can be stored in the same warehouse.
EPISODE_VAULT = VaultModel(
    CHARACTER_VAULT.record_source, (CHARACTER, EPISODE, EPISODE_LINK)
)


def build_character_sources(staging_df: DataFrame) -> Sources:
    """Build the character vault's sources from staging rows that have a ``load_ts``."""
    return {"characters": staging_df}


def build_episode_sources(staging_df: DataFrame) -> Sources:
    """Build the episode vault's sources: the staging rows, and their exploded episode lists."""
    appearances_df = staging_df.filter(F.isnotnull("id")).select(
        "load_ts", "id", F.explode(split_list("episode")).alias("episode")
    )
    return {"characters": staging_df, "appearances": appearances_df}


CUSTOMER = Hub("customer", {"customer": ("c_custkey",), "orders": ("o_custkey",)})
ORDER = Hub("order", {"orders": ("o_orderkey",), "lineitem": ("l_orderkey",)})
PART = Hub("part", {"lineitem": ("l_partkey",)})
SUPPLIER = Hub("supplier", {"lineitem": ("l_suppkey",)})

ORDER_VAULT = VaultModel(
    "order system",
    (
        CUSTOMER,
        ORDER,
        PART,
        SUPPLIER,
        Satellite(
            CUSTOMER,
            "details",
            source="customer",
            key_columns=("c_custkey",),
            attributes=(
                Attribute("customer_name", ("c_name",)),
                Attribute("nation_key", ("c_nationkey",)),
                Attribute("market_segment", ("c_mktsegment",)),
            ),
        ),
        Link(
            "order_customer",
            "orders",
            (LinkEnd(ORDER, "o_orderkey"), LinkEnd(CUSTOMER, "o_custkey")),
        ),
        Link(
            "order_part_supplier",
            "lineitem",
            (
                LinkEnd(ORDER, "l_orderkey"),
                LinkEnd(PART, "l_partkey"),
                LinkEnd(SUPPLIER, "l_suppkey"),
            ),
        ),
    ),
)
