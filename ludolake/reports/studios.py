"""Studio families: connected components of developers and publishers that share games."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.functions.tokens import normalize_studio_name
from ludolake.operators.components import connected_components
from ludolake.operators.joins import lookup_join
from ludolake.sources.storage import materialize
from ludolake.sources.tables import read_records

_ROLES = ["developer", "publisher"]


def studio_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each studio to a family of studios transitively linked by shared games.

    A family is named after the studio that sorts first. Name matching ignores case and leading or
    trailing spaces.
    """
    raw_pairs = read_records(spark, data_dir).select(*_ROLES).distinct()
    normalized_names = {role: normalize_studio_name(F.col(role)) for role in _ROLES}
    pairs = materialize(raw_pairs.withColumns(normalized_names), "studio_pairs")
    members = connected_components(pairs, *_ROLES).toDF("studio", "family")
    family_sizes = members.groupBy("family").agg(
        (F.count("*") + 1).alias("family_size")
    )

    studios = (
        pairs.select(F.explode(F.array(*_ROLES)).alias("studio")).dropna().distinct()
    )
    families = studios.join(members, "studio", "left").select(
        "studio", F.coalesce("family", "studio").alias("family")
    )
    return lookup_join(families, family_sizes, ["family"], "left").select(
        "studio", "family", F.coalesce("family_size", F.lit(1)).alias("family_size")
    )
