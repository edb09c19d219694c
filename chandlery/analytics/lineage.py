"""Track a market across renames of its asset pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from chandlery.operators.graph import connected_components
from chandlery.operators.joins import join_lookup
from chandlery.schema import SYMBOL_KEY


def build_pair_lineages(pair_map_versions: DataFrame) -> DataFrame:
    """Label each pair name with its connected component's minimum name (``lineage``) and size.

    Two names are connected if the same symbol has been mapped to both. Edges run only to a symbol's
    minimum name, which yields the same components as connecting all of its names pairwise.
    """
    mappings = pair_map_versions.select(*SYMBOL_KEY, "asset_pair")
    for column in mappings.columns:
        mappings = mappings.filter(col(column) != "")
    min_names = mappings.groupBy(*SYMBOL_KEY).agg(F.min("asset_pair").alias("hub"))
    edges = join_lookup(mappings, min_names, SYMBOL_KEY).select("asset_pair", "hub")
    components = connected_components(edges).toDF("asset_pair", "component")

    pair_names = (
        mappings.select("asset_pair")
        .distinct()
        .join(components, "asset_pair", "left")
        .withColumn("component", coalesce("component", "asset_pair"))
    )
    lineages = pair_names.groupBy("component").agg(
        F.min("asset_pair").alias("lineage"), count("*").alias("name_count")
    )
    return join_lookup(pair_names, lineages, ["component"]).drop("component")
