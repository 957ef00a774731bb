"""Features for lead scoring: amount, age, and one-hot encoded sector and funding stage."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
)

from dealsift import rules
from dealsift.functions.numbers import finite_or_null, zero_if_null, divide_or_zero
from dealsift.functions.text import case_when
from dealsift.sources import files

NUMERIC_FEATURES = ("funding_amount_usd_mn", "days_since_funding")
FEATURE_INPUTS = (*NUMERIC_FEATURES, "sector", "funding_round")
SECTOR_PREFIX, STAGE_PREFIX = "sector_", "round_"
# Layouts with more categorical levels are kept as a table instead of in memory. This does not affect the model.
LEVELS_IN_MEMORY = 10_000


def numeric_features() -> tuple[Column, Column]:
    """Return the amount and age columns, with defaults imputed for missing values."""
    amount, age = map(col, NUMERIC_FEATURES)
    return zero_if_null(finite_or_null(amount)), coalesce(
        age, lit(rules.UNKNOWN_AGE)
    ).cast("double")


def sector_level() -> Column:
    return coalesce("sector", lit(rules.OTHER_SECTOR))


def stage_level() -> Column:
    return coalesce("funding_round", lit(rules.UNDISCLOSED))


def sector_feature() -> Column:
    """Return the one-hot feature name for the lead's sector."""
    return concat(lit(SECTOR_PREFIX), sector_level())


def stage_feature() -> Column:
    """Return the one-hot feature name for the lead's funding stage."""
    return concat(lit(STAGE_PREFIX), stage_level())


@dataclass(frozen=True)
class FeatureLayout:
    """The ordered sectors and funding stages to one-hot encode, fixed at training time.

    The layout is part of the model and is held in memory with it. ``LevelDictionary`` is the table-backed equivalent.
    """

    sectors: tuple[str, ...]
    stages: tuple[str, ...]

    @classmethod
    def fit(cls, leads: DataFrame) -> "FeatureLayout":
        """Fit a layout on all levels in ``leads``, sorted by code point, with no cardinality limit."""
        return cls.from_names(
            sorted(row.name for row in _distinct_levels(leads).collect())
        )

    @classmethod
    def fit_if_small(cls, leads: DataFrame) -> "FeatureLayout | None":
        """Like ``fit``, but return None without collecting all levels if there are more than ``LEVELS_IN_MEMORY``."""
        levels = _distinct_levels(leads).take(LEVELS_IN_MEMORY + 1)
        return (
            cls.from_names(sorted(row.name for row in levels))
            if len(levels) <= LEVELS_IN_MEMORY
            else None
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FeatureLayout":
        """Load a layout written by ``save``. Raises ``ValueError`` if the file contents are invalid."""
        names = json.loads(files.read_text(spark, f"{folder}/features.json"))
        is_string_list = isinstance(names, list) and all(
            isinstance(name, str) for name in names
        )
        layout = cls.from_names(names if is_string_list else [])
        if layout.names != names:
            raise ValueError("These are not the ordered names of features.")
        return layout

    def save(self, spark: SparkSession, folder: str) -> None:
        files.write_text(spark, f"{folder}/features.json", json.dumps(self.names))

    @classmethod
    def from_names(cls, names: list[str]) -> "FeatureLayout":
        def extract_levels(prefix: str) -> tuple[str, ...]:
            return tuple(
                name.removeprefix(prefix) for name in names if name.startswith(prefix)
            )

        return cls(extract_levels(SECTOR_PREFIX), extract_levels(STAGE_PREFIX))

    @property
    def names(self) -> list[str]:
        """The feature names in vector index order."""
        sectors = [SECTOR_PREFIX + sector for sector in self.sectors]
        return [
            *NUMERIC_FEATURES,
            *sectors,
            *(STAGE_PREFIX + stage for stage in self.stages),
        ]

    @property
    def width(self) -> int:
        return len(self.names)

    def used_at(self, indices: Sequence[int]) -> "FeatureLayout":
        """Return the layout for a model that uses only these feature indices. In-memory layouts need no pruning."""
        return self

    def names_to_rank(self, top: int) -> dict[int, str]:
        """Return the candidate names for a model's ``top`` features, keyed by feature index."""
        return dict(enumerate(self.names))

    def with_vectors(self, leads: DataFrame, name: str) -> DataFrame:
        """Add each lead's features as a sparse vector. Unseen levels are encoded as all zeros."""
        numeric_cols = dict(zip(("_amount", "_age"), numeric_features()))
        input_cols = list(numeric_cols)
        features = leads.drop(name).withColumns(numeric_cols)
        if self.sectors or self.stages:
            input_cols.append("_indicators")
            features = self._indicators.transform(
                features.withColumn("_levels", _levels())
            )
        vectors = VectorAssembler(inputCols=input_cols, outputCol=name).transform(
            features
        )
        return vectors.drop("_levels", *input_cols).withMetadata(
            name, {"ml_attr": {"num_attrs": self.width}}
        )

    @cached_property
    def _indicators(self) -> CountVectorizerModel:
        """The one-hot encoder. It looks up indices in a hash map, so per-row cost is independent of layout width."""
        return CountVectorizerModel.from_vocabulary(
            self.names[len(NUMERIC_FEATURES) :], "_levels", "_indicators"
        )


def compute_feature_drift(stored_leads: DataFrame, new_leads: DataFrame) -> DataFrame:
    """Compute the count and share of stored and new leads per feature and level."""
    amount, days = map(col, NUMERIC_FEATURES)
    medium = rules.MEDIUM_DEAL
    large = rules.LARGE_DEAL
    fresh = rules.FRESH_DAYS
    recent = rules.RECENT_DAYS
    amount_buckets = [
        (amount < medium, f"under {medium}"),
        (amount <= large, f"{medium} to {large}"),
    ]
    age_buckets = [
        (days <= fresh, f"to {fresh}"),
        (days <= recent, f"{fresh + 1} to {recent}"),
    ]
    levels = {
        "sector": sector_level(),
        "funding_round": stage_level(),
        "amount": case_when(
            [*amount_buckets, (amount > large, f"over {large}")], "missing"
        ),
        "age": case_when([*age_buckets, (days > recent, f"over {recent}")], "missing"),
    }

    def select_levels(leads: DataFrame, is_new: bool) -> DataFrame:
        return leads.select(
            lit(is_new).alias("is_new"),
            *[level.alias(name) for name, level in levels.items()],
        )

    def compute_share(count_col: str, leads: DataFrame) -> Column:
        return divide_or_zero(count_col, leads.agg(count("*")).scalar())

    combined = (
        select_levels(stored_leads, False)
        .unionByName(select_levels(new_leads, True))
        .unpivot("is_new", list(levels), "feature", "level")
    )
    counts = combined.groupBy("feature", "level").agg(
        count_if(~col("is_new")).alias("stored_count"),
        count_if("is_new").alias("new_count"),
    )
    return counts.withColumns(
        {
            "stored_share": compute_share("stored_count", stored_leads),
            "new_share": compute_share("new_count", new_leads),
        }
    )


def _distinct_levels(leads: DataFrame) -> DataFrame:
    return leads.select(explode(_levels()).alias("name")).distinct()


def _levels() -> Column:
    return array(sector_feature(), stage_feature())
