"""Column names shared by all tables, and the role of each statement attribute."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

CUSTOMER = "customer_id"
DATE = "s_2"
LOAD_SEQ = "load_seq"
LOADED_AT = "loaded_at"
STATEMENT_COUNT = "s_2_count"
CUSTOMER_CODE = "cid"
ATTRIBUTE = "attribute"
TARGET = "target"
PREDICTION = "prediction"
MODEL = "model_name"
LINE_ID = "line_id"
FOLD = "fold"
SPLIT = "data_split"
BOOST_ROUND = "boost_round"
DATASET = "dataset"
ROW_ID = "row_id"

NON_FEATURE_COLUMNS = (
    CUSTOMER,
    DATE,
    LOAD_SEQ,
    LOADED_AT,
    CUSTOMER_CODE,
    TARGET,
    DATASET,
    ROW_ID,
)


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns required by a job or model."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], table_name: str
) -> None:
    """Raise ``MissingColumnsError`` if any required column is missing from ``columns``."""
    missing = sorted(set(required) - set(columns))
    if missing:
        raise MissingColumnsError(f"{table_name} lacks: {', '.join(missing)}")


@dataclass(frozen=True)
class PanelSpec:
    """The attributes of a statement and how each is used in feature engineering.

    Attributes:
        payment, spend, balance, delinquency: The four families of numeric attributes.
        other_numeric: Numeric attributes outside the families; they get no difference or middle-value features.
        categorical: Integer-encoded categorical attributes.
        averaged_codes: Categorical attributes whose mean code is used as a feature.
        redundant: Columns that are dropped on read.
        after_pay_amounts, after_pay_payments: Each payment is subtracted from each amount.
        ratios: ``(name, numerator, denominator)`` of each ratio computed on the latest statement.
    """

    payment: tuple[str, ...] = ()
    spend: tuple[str, ...] = ()
    balance: tuple[str, ...] = ()
    delinquency: tuple[str, ...] = ()
    other_numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    averaged_codes: tuple[str, ...] = ()
    redundant: tuple[str, ...] = ()
    after_pay_amounts: tuple[str, ...] = ()
    after_pay_payments: tuple[str, ...] = ()
    ratios: tuple[tuple[str, str, str], ...] = ()

    @property
    def money(self) -> tuple[str, ...]:
        """The payment, spend and balance attributes."""
        return self.payment + self.spend + self.balance

    @property
    def families(self) -> tuple[str, ...]:
        """The attributes of all four families."""
        return self.money + self.delinquency

    @property
    def numeric(self) -> tuple[str, ...]:
        """All numeric attributes."""
        return self.families + self.other_numeric

    @property
    def attributes(self) -> tuple[str, ...]:
        """The numeric attributes followed by the categorical attributes."""
        return self.numeric + self.categorical

    def fitted_to(self, columns: Sequence[str]) -> PanelSpec:
        """Validate that all required columns are present and return a spec that treats extra columns as numeric."""
        require_columns(
            columns, (CUSTOMER, DATE, LOAD_SEQ, *self.attributes), "the statement table"
        )
        known_columns = {*self.attributes, *self.redundant, *NON_FEATURE_COLUMNS}
        extra_columns = tuple(
            column for column in columns if column not in known_columns
        )
        return replace(self, other_numeric=self.other_numeric + extra_columns)


def _names(text: str) -> tuple[str, ...]:
    return tuple(text.split())


# The anonymized attributes of monthly card statements, grouped by role.
CARD_STATEMENTS = PanelSpec(
    payment=_names("p_2 p_3 p_4"),
    spend=_names(
        "s_3 s_5 s_6 s_7 s_8 s_9 s_11 s_12 s_13 s_15 s_16 s_17 s_18 s_19 s_20 s_22 s_23 s_24 s_25 s_26 s_27"
    ),
    balance=_names(
        "b_1 b_2 b_3 b_5 b_6 b_7 b_8 b_9 b_10 b_11 b_12 b_13 b_14 b_15 b_17 b_18 b_21 b_23 b_24 b_25 b_26 b_27 b_28 "
        "b_36 b_37 b_40"
    ),
    delinquency=_names(
        "d_39 d_41 d_42 d_45 d_46 d_48 d_50 d_51 d_53 d_55 d_56 d_58 d_59 d_60 d_62 d_70 d_71 d_74 d_75 d_78 d_83 "
        "d_102 d_112 d_113 d_115 d_118 d_119 d_121 d_122 d_128 d_132 d_140 d_141 d_144 d_145"
    ),
    other_numeric=_names("d_131"),
    categorical=_names("b_30 b_38 d_63 d_64 d_66 d_68 d_114 d_116 d_117 d_120 d_126"),
    averaged_codes=_names("b_30 b_38 d_66 d_114 d_117 d_120 d_126"),
    redundant=_names("d_103 d_139"),
    after_pay_amounts=_names("b_11 b_14 b_17 d_39 d_131 s_16 s_23"),
    after_pay_payments=_names("p_2 p_3"),
    ratios=(("p2b9", "p_2", "b_9"),),
)
