"""Feature definitions and construction of the wide feature table from valid statements."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    flatten,
    size,
    sort_array,
)

from riskpanel.functions.numbers import denoised_double, denoised_half, quoted
from riskpanel.operators import measures
from riskpanel.operators.histories import Histories
from riskpanel.operators.layouts import ATTRIBUTE_NO, CODES, lookup_attribute_name, pack
from riskpanel.operators.measures import Measure
from riskpanel.operators.statements import to_select_exprs, payment_position_exprs
from riskpanel.operators.summaries import (
    CALENDAR_FEATURES,
    prepare_histories,
    compute_calendar_features,
    compute_measures,
    compute_profiles,
)
from riskpanel.spec import CUSTOMER, DATE, TARGET, PanelSpec, require_columns

_COUNT_MEASURES = (measures.COUNT, measures.COUNT_DISTINCT)
_HALF_PRECISION_KEY = "half_precision"


@dataclass(frozen=True)
class FeatureFlags:
    """Flags that enable optional feature blocks and control how features are computed.

    Attributes:
        category: Include counts, standard deviations, means and first values of the categorical attributes. Their
            latest values are always included.
        lag: Include first values of the numeric attributes and lag differences of the family attributes.
        middle: Include the family attributes' values on the middle statement.
        difference_periods: Lags, in statements, used for the lag differences.
        half_precision: Also round denoised values to float16, for models that were trained on such values.
    """

    category: bool = True
    lag: bool = True
    middle: bool = True
    difference_periods: tuple[int, ...] = (1, 2)
    half_precision: bool = False


DEFAULT_FEATURE_FLAGS = FeatureFlags()


@dataclass(frozen=True)
class Feature:
    """A measure applied to one attribute. Calendar and cross-attribute features have only a name."""

    name: str
    attribute: str | None = None
    measure: Measure | None = None


class FeatureSet:
    """An ordered set of features and the logic to compute them.

    Features are read from a customer's *profile*: a single array of doubles holding every required measure of every
    required attribute. This keeps query plans narrow until the final projection and prunes unused attributes and
    measures. Distinct counts of categorical codes are expensive, so they are aggregated separately from the numeric
    attributes, if there are any.
    """

    def __init__(
        self, spec: PanelSpec, features: Sequence[Feature], half_precision: bool = False
    ) -> None:
        self.spec = spec
        self.half_precision = half_precision
        self._clean = denoised_half if half_precision else denoised_double
        self.features = tuple(features)
        self.names = [feature.name for feature in features]

        payment_exprs = payment_position_exprs(spec, str)
        payment_sql = " ".join(payment_exprs.get(name, "") for name in self.names)
        feature_attributes = {feature.attribute for feature in features}
        inputs = [
            name
            for name in spec.attributes
            if name in feature_attributes or quoted(name) in payment_sql
        ]
        self.categorical = tuple(name for name in inputs if name in spec.categorical)
        self.numeric = (
            tuple(name for name in inputs if name in spec.numeric)
            if inputs
            else spec.attributes[:1]
        )

        required = dict.fromkeys(
            [
                measures.LATEST,
                *(feature.measure for feature in features if feature.measure),
            ]
        )
        self._counts_codes_apart = measures.COUNT_DISTINCT in required and bool(
            self.numeric
        )
        self.measures = [
            m
            for m in required
            if not (self._counts_codes_apart and m == measures.COUNT_DISTINCT)
        ]

    @classmethod
    def full(
        cls, spec: PanelSpec, flags: FeatureFlags = DEFAULT_FEATURE_FLAGS
    ) -> FeatureSet:
        """Return all model features in the enabled blocks, in feature table column order."""
        features = [
            *(
                Feature(attribute, attribute, measures.LATEST)
                for attribute in spec.attributes
            ),
            *map(Feature, payment_position_exprs(spec, str)),
            *map(Feature, CALENDAR_FEATURES),
            *_build_feature_block(spec.numeric, measures.SUMMARY_MEASURES),
            *_build_feature_block(spec.money, measures.EXTREMES_VS_LATEST_MEASURES),
            *_build_feature_block(
                spec.numeric, measures.LATEST_VS_MEAN_MEASURES + measures.RANGE_MEASURES
            ),
        ]
        if flags.lag:
            features += _build_feature_block(spec.numeric, [measures.FIRST])
            features += _build_feature_block(
                spec.families,
                [measures.lag_difference(lag) for lag in flags.difference_periods],
            )
        if flags.middle:
            features += _build_feature_block(spec.families, [measures.MIDDLE])
        if flags.category:
            features += cls.of_categories(spec).features
        return cls(spec, features, flags.half_precision)

    @classmethod
    def of_categories(cls, spec: PanelSpec) -> FeatureSet:
        """Return the features that describe how categorical attributes vary over a customer's history."""
        code_measures = [*_COUNT_MEASURES, measures.STD, measures.FIRST]
        return cls(
            spec,
            _build_feature_block(spec.categorical, code_measures)
            + _build_feature_block(spec.averaged_codes, [measures.MEAN]),
        )

    @classmethod
    def by_name(
        cls, spec: PanelSpec, names: Sequence[str], half_precision: bool = False
    ) -> FeatureSet:
        """Return the named features in the given order. Raises an error if a name is unknown."""
        periods = {
            int(match[1])
            for name in names
            if (match := re.search(r"_diff(\d+)$", name))
        }
        flags = FeatureFlags(difference_periods=tuple(periods))
        catalog = {feature.name: feature for feature in cls.full(spec, flags).features}
        require_columns(catalog, names, "the feature table")
        return cls(spec, [catalog[name] for name in names], half_precision)

    def profiles(
        self,
        statements: DataFrame,
        extra_df: DataFrame | None = None,
        customers: DataFrame | None = None,
        dated: bool = False,
    ) -> DataFrame:
        """Return one profile row per customer, against which :meth:`expressions` can be evaluated.

        Args:
            statements: Valid statements.
            extra_df: Additional per-customer columns, such as labels, joined while the profiles are partitioned by ID.
            customers: If given, only these customers are processed.
            dated: Include each customer's latest statement date even if no calendar feature is requested.
        """
        needs_calendar_join = (
            dated
            or self._counts_codes_apart
            or not set(self.names).isdisjoint(CALENDAR_FEATURES)
        )
        distinct_counts = (
            size(collect_set(col(CODES)[i])) for i in range(len(self.categorical))
        )
        code_counts = (
            [array(*distinct_counts).alias("code_counts")]
            if self._counts_codes_apart
            else []
        )

        def build_profiles(prepared_df: DataFrame, packed_df: DataFrame) -> DataFrame:
            profiles = compute_profiles(
                prepared_df,
                self.measures,
                len(self.numeric),
                len(self.categorical),
                self._clean,
            )
            for narrow_df in (
                (
                    compute_calendar_features(packed_df, *code_counts)
                    if needs_calendar_join
                    else None
                ),
                extra_df,
            ):
                if narrow_df is not None:
                    # A shuffle hash join built on the narrow side avoids sorting the wide side.
                    profiles = profiles.join(
                        narrow_df.hint("shuffle_hash"), CUSTOMER, "left"
                    )
            return profiles

        histories = Histories.of(self.pack(statements), customers)
        return prepare_histories(histories, self.measures).apply(
            build_profiles, histories
        )

    def pack(self, statements: DataFrame) -> DataFrame:
        """Pack the statements, keeping only the attributes these features require."""
        return pack(statements, self.numeric, self.categorical)

    def measure(
        self, packed_df: DataFrame, selected_measures: Sequence[Measure]
    ) -> DataFrame:
        """Compute measures per customer and attribute. Numeric values are denoised; codes are used unchanged."""
        return compute_measures(
            packed_df,
            selected_measures,
            len(self.numeric),
            len(self.categorical),
            self._clean,
        )

    def gather(self, summaries: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Collect each customer's per-attribute rows of measures into a single ``profile`` array."""
        entry = array(ATTRIBUTE_NO, *(measure.name for measure in self.measures))
        return summaries.groupBy(CUSTOMER, *keep).agg(
            flatten(sort_array(collect_list(entry))).alias("profile")
        )

    def expressions(self) -> dict[str, str]:
        """Map each feature name to the SQL expression that computes it from a profile row."""
        latest_exprs = {
            quoted(attribute): self._cell(attribute, measures.LATEST)
            for attribute in self.numeric
        }
        other_exprs = payment_position_exprs(self.spec, latest_exprs.get) | {
            name: name for name in CALENDAR_FEATURES
        }
        return {
            f.name: (
                self._cell(f.attribute, f.measure) if f.measure else other_exprs[f.name]
            )
            for f in self.features
        }

    def _cell(self, attribute: str, measure: Measure) -> str:
        if measure not in self.measures:
            return f"bigint(get(code_counts, {self.categorical.index(attribute)}))"
        entry_offset = (self.numeric + self.categorical).index(attribute) * (
            1 + len(self.measures)
        )
        value_expr = f"get(profile, {entry_offset + 1 + self.measures.index(measure)})"
        if measure in _COUNT_MEASURES:
            return f"bigint({value_expr})"
        if attribute in self.spec.categorical and measure in (
            measures.LATEST,
            measures.FIRST,
        ):
            return f"int({value_expr})"
        return value_expr


def build_features(
    statements: DataFrame,
    features: FeatureSet,
    extra_df: DataFrame | None = None,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Build the feature table: ID, latest date, the columns of ``extra_df`` (such as labels) and the features.

    Nothing is fitted, so training and test statements are processed independently. Undefined features are null.
    """
    leading_cols = [
        CUSTOMER,
        DATE,
        *(extra_df.drop(CUSTOMER).columns if extra_df is not None else ()),
    ]
    profiles = features.profiles(statements, extra_df, customers, dated=True)
    if features.half_precision:
        profiles = profiles.withMetadata(CUSTOMER, {_HALF_PRECISION_KEY: True})
    return profiles.selectExpr(*leading_cols, *to_select_exprs(features.expressions()))


def is_half_precision(df: DataFrame) -> bool:
    """Return whether the ID column's metadata marks a feature table or model matrix as built from float16 values."""
    return df.schema[CUSTOMER].metadata.get(_HALF_PRECISION_KEY, False)


def join_labels(customers: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join ``target`` as a tinyint. Unlabelled customers are kept with a null target."""
    return customers.join(
        labels.select(CUSTOMER, col(TARGET).cast("tinyint")), CUSTOMER, "left"
    )


def unpivot_features_by_attribute(
    feature_df: DataFrame, features: FeatureSet
) -> DataFrame:
    """Unpivot a feature table into a readable view with one row per customer and attribute.

    An attribute's features appear as ``latest_value`` or ``latest_code`` and as ``x_<measure>``, which is null if the
    attribute has no such feature. Columns that are not tied to a single attribute are repeated on every row.
    """
    spec = features.spec
    output_measures = (*measures.NUMERIC_MEASURES, *_COUNT_MEASURES)
    feature_cols = {
        (f.attribute, f.measure): quoted(f.name) for f in features.features if f.measure
    }
    id_and_feature_cols = {CUSTOMER, *features.names}
    leading_cols = [
        column for column in feature_df.columns if column not in id_and_feature_cols
    ]
    repeated_cols = list(
        map(
            quoted,
            [*leading_cols, *CALENDAR_FEATURES, *payment_position_exprs(spec, str)],
        )
    )

    def build_row_exprs(attribute_no: int, attribute: str) -> list[str]:
        latest_col = quoted(attribute)
        latest_exprs = (
            ["double(NULL)", latest_col]
            if attribute in spec.categorical
            else [latest_col, "int(NULL)"]
        )
        measure_exprs = (
            f"{'bigint' if m in _COUNT_MEASURES else 'double'}({feature_cols.get((attribute, m), 'NULL')})"
            for m in output_measures
        )
        return [str(attribute_no), *latest_exprs, *measure_exprs]

    value_cols = [
        "latest_value",
        "latest_code",
        *(f"x_{measure.name}" for measure in output_measures),
    ]
    stack_args = ", ".join(
        expr for entry in enumerate(spec.attributes) for expr in build_row_exprs(*entry)
    )
    stack_expr = f"stack({len(spec.attributes)}, {stack_args}) AS ({ATTRIBUTE_NO}, {', '.join(value_cols)})"
    unpivoted_df = feature_df.selectExpr(CUSTOMER, *repeated_cols, stack_expr)
    return unpivoted_df.select(
        CUSTOMER, lookup_attribute_name(spec.attributes), *repeated_cols, *value_cols
    )


def _build_feature_block(
    attributes: Sequence[str], block_measures: Sequence[Measure]
) -> list[Feature]:
    return [
        Feature(f"{name}_{measure.name}", name, measure)
        for name in attributes
        for measure in block_measures
    ]
