"""Column-level data quality rules, evaluated together in a single pass over a table."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from ludolake import presets
from ludolake.functions.numbers import plain_decimal
from ludolake.operators.bounded import collect_bounded
from ludolake.operators.columns import column, create_empty_df, matching_condition_names
from ludolake.schemas import BOOLEAN, LONG, TEXT, struct

RULE_KINDS = ("not_null", "between", "in_set", "max_length")

OUTCOME_FIELDS = {
    "suite": TEXT,
    "rule_id": LONG,
    "column_name": TEXT,
    "rule_kind": TEXT,
    "row_count": LONG,
    "evaluated_count": LONG,
    "unexpected_count": LONG,
    "success": BOOLEAN,
}


@dataclass(frozen=True)
class Rule:
    """A single-column quality rule. `not_null` evaluates every row; other kinds skip nulls.

    A rule passes if the fraction of evaluated rows that are valid is at least `mostly`, or if no
    rows are evaluated. Bounds are inclusive, and `None` means unbounded.
    """

    kind: str
    column: str
    lo: float | None = None
    hi: float | None = None
    allowed: tuple[str, ...] = ()
    mostly: float = 1.0
    suite: str = "core"
    rule_id: int | None = None

    def applies_to(self, df: DataFrame) -> bool:
        """Return whether the rule kind is supported and its column exists in `df`."""
        return self.kind in RULE_KINDS and self.column in df.columns

    def is_measured(self) -> Column:
        """Return a predicate matching the rows this rule evaluates."""
        return (
            F.lit(True) if self.kind == "not_null" else column(self.column).isNotNull()
        )

    def is_broken(self, df: DataFrame) -> Column:
        """Return a predicate matching evaluated rows that violate this rule. Never null."""
        if not self.applies_to(df):
            raise ValueError(f"cannot check {self.kind!r} on column {self.column!r}")
        return self.is_measured() & ~F.coalesce(self._conforms(df), F.lit(False))

    def _conforms(self, df: DataFrame) -> Column:
        value = column(self.column)
        if self.kind == "not_null":
            return value.isNotNull()
        string_value = value.cast("string")
        if self.kind == "in_set":
            return string_value.isin(list(self.allowed))
        upper_bound = float("inf") if self.hi is None else self.hi
        if self.kind == "max_length":
            return F.length(string_value) <= upper_bound
        is_numeric = isinstance(df.schema[self.column].dataType, NumericType)
        numeric_value = (
            value.cast("double") if is_numeric else plain_decimal(string_value)
        )
        return numeric_value.between(
            float("-inf") if self.lo is None else self.lo, upper_bound
        )


def check_not_null(column_name: str, mostly: float = 1.0) -> Rule:
    """Build a rule requiring non-null values."""
    return Rule("not_null", column_name, mostly=mostly)


def check_between(
    column_name: str, lo: float | None, hi: float | None, mostly: float = 1.0
) -> Rule:
    """Build a rule requiring numbers or plain decimal strings within the inclusive bounds."""
    return Rule("between", column_name, lo=lo, hi=hi, mostly=mostly)


def check_in_set(column_name: str, allowed: Iterable[str], mostly: float = 1.0) -> Rule:
    """Build a rule requiring an exact match with one of the allowed values."""
    return Rule("in_set", column_name, allowed=tuple(allowed), mostly=mostly)


def check_max_length(
    column_name: str, limit: int = presets.COLUMN_WIDTH, mostly: float = 1.0
) -> Rule:
    """Build a rule requiring values of at most `limit` characters."""
    return Rule("max_length", column_name, hi=limit, mostly=mostly)


def standard_rules(owner_labels: Iterable[str] = presets.OWNER_LABELS) -> list[Rule]:
    """Return rules requiring a non-null `appid`, a 0-100 discount and a known owner range."""
    return [
        check_not_null("appid"),
        check_between("discount", 0, 100),
        check_in_set("owners", owner_labels),
    ]


def rules_from_table(rules_df: DataFrame) -> list[Rule]:
    """Load rules from a table, so rules can be added without code changes."""
    return [
        Rule(
            kind=row.rule_kind,
            column=row.column_name,
            lo=row.lo,
            hi=row.hi,
            allowed=tuple(value for value in row.allowed or () if value is not None),
            mostly=1.0 if row.mostly is None else row.mostly,
            suite=row.suite,
            rule_id=row.rule_id,
        )
        for row in collect_bounded(rules_df, "rules")
    ]


def violates_any_rule(df: DataFrame, rules: Sequence[Rule]) -> Column:
    """Return a predicate matching rows that violate at least one rule."""
    return reduce(or_, (rule.is_broken(df) for rule in rules), F.lit(False))


def get_invalid_columns(df: DataFrame, rules: Sequence[Rule]) -> Column:
    """Return a sorted array of the names of the columns that violate a rule in each row."""
    return matching_condition_names(
        {
            name: violates_any_rule(df, [rule for rule in rules if rule.column == name])
            for name in {rule.column for rule in rules}
        }
    )


def _build_outcome_expr(df: DataFrame, rule: Rule) -> Column:
    evaluated_count = F.lit(None)
    unexpected_count = F.lit(None)
    success = F.lit(False)
    if rule.applies_to(df):
        evaluated_count = F.count_if(rule.is_measured())
        unexpected_count = F.count_if(rule.is_broken(df))
        pass_rate = F.try_divide(evaluated_count - unexpected_count, evaluated_count)
        success = F.coalesce(pass_rate >= rule.mostly, F.lit(True))
    rule_metadata = map(F.lit, (rule.suite, rule.rule_id, rule.column, rule.kind))
    return F.struct(
        *rule_metadata, F.count("*"), evaluated_count, unexpected_count, success
    ).cast(struct(OUTCOME_FIELDS))


def run_suite(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Compute one outcome per rule in a single aggregation, optionally grouped by `by`.

    A rule that cannot be applied fails with null counts and does not affect the other rules.
    """
    if not rules:
        schema = StructType([*df.select(*by).schema, *struct(OUTCOME_FIELDS)])
        return create_empty_df(df.sparkSession, schema)
    outcomes = F.array(*[_build_outcome_expr(df, rule) for rule in rules]).alias(
        "outcomes"
    )
    return df.groupBy(*by).agg(outcomes).select(*by, F.inline_outer("outcomes"))


def evaluate_quality_gate(outcomes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return a `passed` flag indicating that every rule succeeded, optionally grouped by `by`."""
    return outcomes.groupBy(*by).agg(
        (F.count_if(~F.col("success")) == 0).alias("passed")
    )
