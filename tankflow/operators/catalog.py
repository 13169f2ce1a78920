"""The tag catalog and tank lists as relational tables.

The catalog arrives with one column per signal role; it is unpivoted into
``(tank, signal, tag)`` rows once, so every later step joins on the tag and
the plan does not grow with the number of tanks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tankflow.functions.parsing import split_pump_list, strip_text_sql

# Signal roles in fetch order, with the catalog column naming each one's tag.
ROLE_COLUMNS = [
    ("temp", "temp_tag"),
    ("level", "level_tag"),
    ("pump", "pump_tag"),
    ("density", "density_tag"),
    ("kilos", "kilos_tag"),
    ("gcas", "gcas_tag"),
    ("discharge", "discharge_tag"),
]
REQUIRED_ROLES = [role for role, _ in ROLE_COLUMNS if role != "discharge"]
NUMERIC_ROLES = ["level", "temp", "density", "kilos", "pump", "discharge"]


def catalog_roles(catalog: DataFrame) -> DataFrame:
    """One row per tank and role: ``(tank, signal, tag, required, role_pos)``.

    The optional discharge role is listed only where the catalog names it.
    No shuffle: each catalog row expands in place.
    """
    entries = ", ".join(
        f"named_struct('signal', '{role}', 'tag', {column}, 'required', {str(role != 'discharge').lower()}, "
        f"'role_pos', {pos})"
        for pos, (role, column) in enumerate(ROLE_COLUMNS)
    )
    roles = catalog.selectExpr("tank", f"inline(array({entries}))")
    return roles.where("signal <> 'discharge' OR tag IS NOT NULL")


def is_blank(tag: str) -> F.Column:
    """Null, empty or only white space."""
    return F.expr(f"{tag} IS NULL OR {strip_text_sql(tag)} = ''")


def matchable_roles(catalog: DataFrame) -> DataFrame:
    """Roles whose tag can match samples: null and blank tags match nothing."""
    return catalog_roles(catalog).where(~is_blank("tag"))


def sample_tags(samples: DataFrame) -> DataFrame:
    """Distinct tag names present in a sample table (combined map-side)."""
    return samples.select("tag").distinct()


def catalog_signals(catalog: DataFrame, samples: DataFrame) -> DataFrame:
    """Catalog roles with a status: blank, shared, unmatched or ok."""
    roles = catalog_roles(catalog)
    uses = F.count(F.lit(1)).over(Window.partitionBy("tank", "tag"))
    present = sample_tags(samples).withColumn("present", F.lit(True))
    status = (
        F.when(is_blank("tag"), "blank")
        .when(uses > 1, "shared")
        .when(F.col("present").isNull(), "unmatched")
        .otherwise("ok")
    )
    return roles.join(present, "tag", "left").select(
        "tank", "signal", "tag", F.col("required"), status.alias("status")
    )


def extra_pump_entries(config: DataFrame) -> DataFrame:
    """Each tank's extra pumps as rows ``(tank, pos, pump)``, 0-based."""
    return config.where(F.col("extra_pumps").isNotNull()).select(
        "tank", F.posexplode(split_pump_list("extra_pumps")).alias("pos", "pump")
    )


def extra_pump_list(config: DataFrame, samples: DataFrame) -> DataFrame:
    """Extra pumps per tank, marking those with no sample data."""
    present = sample_tags(samples).select(F.col("tag").alias("pump"), F.lit(True).alias("present"))
    pumps = extra_pump_entries(config)
    return pumps.join(present, "pump", "left").select(
        "tank", F.col("pos").cast("int").alias("pos"), "pump",
        F.coalesce(F.col("present"), F.lit(False)).alias("has_data"),
    )


def tag_samples_by_role(samples: DataFrame, roles: DataFrame) -> DataFrame:
    """Relabel samples with every ``(tank, signal)`` their tag serves.

    The roles table is one row per tank and role; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffle-joins it (with
    skew splitting) otherwise.
    """
    return samples.join(roles.select("tank", "signal", "tag"), "tag")


def tagged_samples(deduped: DataFrame, catalog: DataFrame) -> DataFrame:
    """Deduplicated samples with the tank and signal role of their tag."""
    return tag_samples_by_role(deduped, matchable_roles(catalog)).select(
        "tank", "signal", "ts", "tag", "seq", "value", "value_text", "quality"
    )


def report_tanks(config: DataFrame, catalog: DataFrame) -> DataFrame:
    """Tanks that are listed for the report and have a catalog entry."""
    return config.select("tank", "extra_pumps", "list_position").join(
        catalog.select("tank"), "tank", "left_semi"
    )
