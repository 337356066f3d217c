"""Declarative data quality checks on columns: not null, unique and accepted values."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.keys import union_all
from tillhouse.session import create_literal_df

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
CHECKS = (NOT_NULL, UNIQUE, ACCEPTED_VALUES)


@dataclass(frozen=True)
class Rule:
    """A data quality check on a single column. Only ``not_null`` fails on nulls.

    ``digest`` names a column that holds a hash of this one. If both must be unique, a single
    shuffle on the hash checks both.
    """

    relation: str
    column: str
    check: str
    accepted: tuple[object, ...] = ()
    digest: str | None = None

    def __post_init__(self) -> None:
        if self.check not in CHECKS:
            raise ValueError(
                f"Unknown check {self.check!r} on {self.relation}.{self.column}."
            )

    def complaint(self, failures: int | None) -> str:
        """Return the error message for the given number of failures."""
        return {
            NOT_NULL: f"{failures} rows have no {self.column}.",
            UNIQUE: f"{failures} values of {self.column} occur more than once.",
            ACCEPTED_VALUES: f"{failures} values of {self.column} are not among {self.accepted}.",
        }[self.check]

    def concerns(self) -> Column:
        """Return a predicate matching the rows that could violate this rule."""
        value = F.col(self.column)
        if self.check == NOT_NULL:
            return value.isNull()
        if self.check == UNIQUE:
            return value.isNotNull()
        return value.isNotNull() & ~value.isin(*self.accepted)


def not_null(relation: str, *columns: str) -> list[Rule]:
    return [Rule(relation, column, NOT_NULL) for column in columns]


def unique(relation: str, *columns: str) -> list[Rule]:
    return [Rule(relation, column, UNIQUE) for column in columns]


def unique_key(relation: str, digest: str, key: str) -> list[Rule]:
    return [*unique(relation, digest), Rule(relation, key, UNIQUE, digest=digest)]


def accepted_values(relation: str, column: str, values: Sequence[object]) -> list[Rule]:
    return [Rule(relation, column, ACCEPTED_VALUES, tuple(values))]


def failing_columns(rules: Sequence[Rule]) -> list[Column]:
    """Return one expression per checked column, in name order: its name on failure, else null.

    Uniqueness rules are skipped because they cannot be evaluated on a single row.
    """
    predicates: dict[str, Column] = {}
    for rule in rules:
        if rule.check != UNIQUE:
            predicates[rule.column] = (
                predicates.get(rule.column, F.lit(False)) | rule.concerns()
            )
    return [F.when(predicates[column], column) for column in sorted(predicates)]


def find_duplicate_values(df: DataFrame, column: str, *aggregates: Column) -> DataFrame:
    """Return each duplicated non-null value with its ``occurrences`` and extra aggregates."""
    grouped = df.dropna(subset=column).groupBy(column)
    return grouped.agg(F.count("*").alias("occurrences"), *aggregates).where(
        "occurrences > 1"
    )


def find_unaccepted_values(df: DataFrame, rule: Rule, *aggregates: Column) -> DataFrame:
    """Return each value the rule does not accept with its ``occurrences`` and extra aggregates."""
    grouped = df.where(rule.concerns()).groupBy(rule.column)
    return grouped.agg(F.count("*").alias("occurrences"), *aggregates)


def check_rules(
    read_relation: Callable[[str], DataFrame], rules: Sequence[Rule]
) -> DataFrame:
    """Return one row per rule with its failure count and its status, 'pass' or 'fail'.

    ``not_null`` counts rows; the other checks count distinct offending values. ``read_relation``
    returns a relation by name, and each relation is scanned once for all its rules.
    """
    rules = sorted(rules, key=attrgetter("relation"))
    candidates_df = union_all(
        _select_candidate_violations(read_relation(relation), dict(indexed_rules))
        for relation, indexed_rules in groupby(
            enumerate(rules), key=lambda pair: pair[1].relation
        )
    )
    # Compute one count column per check type; each rule then selects the one for its check.
    counts_df = (
        candidates_df.groupBy("rule", "value")
        .agg(
            F.count("*").alias("rows"),
            F.max("rider").alias("rider"),
            F.count("rider").alias("n"),
        )
        .selectExpr("stack(2, rule, rows, rider, n) AS (rule, count)")
        .groupBy("rule")
        .agg(
            F.sum("count").alias(NOT_NULL),
            F.count_if(F.col("count") > 1).alias(UNIQUE),
            F.count("*").alias(ACCEPTED_VALUES),
        )
    )
    rules_df = create_literal_df(
        candidates_df.sparkSession,
        [
            (rule_id, rule.relation, rule.column, rule.check)
            for rule_id, rule in enumerate(rules)
        ],
        "rule int, relation string, column_name string, check_name string",
    )
    failure_counts = (
        F.when(F.col("check_name") == check, F.col(check)) for check in CHECKS
    )
    return (
        rules_df.join(counts_df, "rule", "left")
        .withColumn("failures", F.coalesce(*failure_counts, F.lit(0)))
        .withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
        .drop("rule", *CHECKS)
    )


def _select_candidate_violations(df: DataFrame, rules: Mapping[int, Rule]) -> DataFrame:
    """Return (rule, value, rider) for each row and each rule that it could violate.

    ``rider`` is the id of a key's uniqueness rule, which reuses the rows emitted for its digest.
    """
    rule_ids = {(rule.column, rule.check): rule_id for rule_id, rule in rules.items()}
    key_rule_ids = {
        rule_ids[rule.digest, UNIQUE]: rule_id
        for rule_id, rule in rules.items()
        if (rule.digest, UNIQUE) in rule_ids
    }

    def build_candidate(rule_id: int, rule: Rule) -> Column:
        value = F.when(
            rule.concerns(), F.expr(f"binary(coalesce(string(`{rule.column}`), ''))")
        )
        key_rule_id = F.when(
            rules[key_rule_ids.get(rule_id, rule_id)].concerns(),
            key_rule_ids.get(rule_id),
        ).cast("int")
        return F.struct(
            F.lit(rule_id).alias("rule"),
            value.alias("value"),
            key_rule_id.alias("rider"),
        )

    candidates = [
        build_candidate(*pair)
        for pair in rules.items()
        if pair[0] not in key_rule_ids.values()
    ]
    return df.select(F.inline(F.array(*candidates))).dropna(subset="value")
