"""A table-backed feature layout for encoding leads whose free-text sectors and stages have unbounded cardinality."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    from_json,
    isnull,
    lit,
    posexplode,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from dealsift import schemas
from dealsift.operators.features import (
    NUMERIC_FEATURES,
    numeric_features,
    sector_feature,
    stage_feature,
)
from dealsift.scaling.ordering import with_position
from dealsift.scaling.skew import skew_join
from dealsift.sources import files
from dealsift.sources.scratch import materialize

NUMBERS, SECTORS, STAGES = range(3)
FEATURE_NAME_SCHEMA = schemas.columns(
    place=schemas.INT, group=schemas.INT, name=schemas.TEXT
)


@dataclass(frozen=True)
class LevelDictionary:
    """A lookup table of feature ``names`` with their zero-based index (``place``) and ``group``, plus group ``sizes``.

    Features are ordered as in a ``FeatureLayout``, but indexed over range partitions and looked up with joins. Levels
    are therefore never collected to the driver, and are broadcast only within the session's broadcast threshold.
    """

    names: DataFrame
    sizes: tuple[int, int, int]

    @classmethod
    def fit(cls, leads: DataFrame, path: str | None = None) -> "LevelDictionary":
        """Build the dictionary from ``leads``: numeric features first, then sectors and stages in code point order.

        It is written to the new directory ``path`` if given, and otherwise materialized as an intermediate result.
        """
        levels = leads.select(
            posexplode(array(sector_feature(), stage_feature())).alias("index", "name")
        )
        levels = materialize(
            levels.select((col("index") + SECTORS).alias("group"), "name").distinct()
        )
        indexed = with_position(levels, [], ["group", "name"], "place")
        indexed = indexed.withColumn(
            "place", (col("place") + len(NUMERIC_FEATURES) - 1).cast("int")
        )
        numeric_names = leads.sparkSession.range(1, numPartitions=1).select(
            posexplode(lit(list(NUMERIC_FEATURES))).alias("place", "name"),
            lit(NUMBERS).alias("group"),
        )
        names = numeric_names.unionByName(indexed).select(*FEATURE_NAME_SCHEMA.names)
        if path is None:
            return cls._of(materialize(names))
        names.write.parquet(path)
        return cls.load(leads.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LevelDictionary":
        return cls._of(spark.read.schema(FEATURE_NAME_SCHEMA).parquet(path))

    @classmethod
    def _of(cls, names: DataFrame) -> "LevelDictionary":
        sizes = names.agg(
            *[count_if(col("group") == group) for group in (NUMBERS, SECTORS, STAGES)]
        ).first()
        return cls(names, tuple(sizes))

    def with_places(self, leads: DataFrame) -> DataFrame:
        """Add the sparse encoding: ``sector_feature``, ``round_feature`` and their ``*_place`` indices.

        Unseen levels get a null index. Skewed levels are salted by ``id``.
        """
        for prefix, feature in {
            "sector": sector_feature(),
            "round": stage_feature(),
        }.items():
            key = f"{prefix}_feature"
            index_col = f"{prefix}_place"
            lookup = self.names.select(
                col("name").alias(key), col("place").alias(index_col)
            )
            leads = skew_join(
                leads.drop(index_col).withColumn(key, feature),
                lookup,
                [key],
                "left",
                row_key=["id"],
            )
        return leads

    def encode(self, leads: DataFrame) -> DataFrame:
        """Apply ``with_places``, then add the dense ``features`` array, ``sector_unseen`` and ``round_unseen``."""
        indicators = self._indicators(col("sector_place"), SECTORS), self._indicators(
            col("round_place"), STAGES
        )
        return self.with_places(leads).withColumns(
            {
                "features": concat(array(*numeric_features()), *indicators),
                "sector_unseen": isnull("sector_place"),
                "round_unseen": isnull("round_place"),
            }
        )

    def _indicators(self, index: Column, group: int) -> Column:
        size = self.sizes[group]
        offset = index - sum(self.sizes[:group])
        zero = lit(0.0)
        one_hot = concat(
            array_repeat(zero, offset),
            array(lit(1.0)),
            array_repeat(zero, size - 1 - offset),
        )
        return coalesce(one_hot, array_repeat(zero, size))


@dataclass(frozen=True)
class WideLayout:
    """A replacement for ``FeatureLayout`` that produces the same feature values when the levels do not fit in memory.

    Training joins the full dictionary. A trained forest reads at most one feature per split, so scoring broadcasts
    only the features whose indices are in ``used``.
    """

    dictionary: LevelDictionary
    used: tuple[int, ...] | None = None

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "WideLayout | None":
        """Load a layout written by ``save``, or return None if the folder does not contain one."""
        path = f"{folder}/features"
        return (
            cls(LevelDictionary.load(spark, path))
            if files.exists(spark, path)
            else None
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.dictionary.names.write.parquet(f"{folder}/features")

    @property
    def width(self) -> int:
        return sum(self.dictionary.sizes)

    def used_at(self, indices: Sequence[int]) -> "WideLayout":
        """Return the layout for a model that reads only these feature indices."""
        return WideLayout(self.dictionary, tuple(indices))

    def names_to_rank(self, top_n: int) -> dict[int, str]:
        """Map index to name for the used features and the first ``top_n`` by name, since unused ones rank by name."""
        first_by_name = self.dictionary.names.orderBy("name").limit(top_n)
        return dict(
            self._used_names().union(first_by_name).select("place", "name").collect()
        )

    def with_vectors(self, leads: DataFrame, output_col: str) -> DataFrame:
        """Add each lead's features as a sparse vector. Unseen or unused levels set no indicator."""
        level_indices = array_compact(array("sector_place", "round_place"))
        indices = concat(lit(list(range(len(NUMERIC_FEATURES)))), level_indices)
        values = concat(
            array(*numeric_features()), array_repeat(lit(1.0), F.size(level_indices))
        )
        vector = _sparse_vector(self.width, indices, values)
        vector_with_metadata = vector.alias(
            output_col, metadata={"ml_attr": {"num_attrs": self.width}}
        )
        encoded = self._with_places(leads.drop(output_col)).select(
            "*", vector_with_metadata
        )
        return encoded.drop(
            "sector_feature", "sector_place", "round_feature", "round_place"
        )

    def _with_places(self, leads: DataFrame) -> DataFrame:
        if self.used is None:
            return self.dictionary.with_places(leads)
        for prefix, feature in {
            "sector": sector_feature(),
            "round": stage_feature(),
        }.items():
            lookup = (
                self._used_names()
                .select("name", "place")
                .toDF(f"{prefix}_feature", f"{prefix}_place")
            )
            leads = leads.withColumn(f"{prefix}_feature", feature).join(
                broadcast(lookup), f"{prefix}_feature", "left"
            )
        return leads

    def _used_names(self) -> DataFrame:
        return self.dictionary.names.filter(col("place").isin(*self.used))


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector on the JVM with a JSON round trip, since no built-in function creates one."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    serialized = to_json(
        struct(
            struct(*[value.alias(name) for name, value in fields.items()]).alias(
                "vector"
            )
        )
    )
    return from_json(serialized, StructType().add("vector", VectorUDT()))["vector"]
