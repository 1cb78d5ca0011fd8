"""Named quality rules: a rule is a boolean Column; a row passes only when it is true.

A rule that cannot be decided (NULL) counts as failed. Counts per rule are computed in
one aggregation pass, so the cost does not grow with the number of rules.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

Rules = Mapping[str, Column]


def passes(rule: Column) -> Column:
    """True only when the rule is decided and true."""
    return F.coalesce(rule, F.lit(False))


def passes_all(rules: Rules) -> Column:
    ok = F.lit(True)
    for rule in rules.values():
        ok = ok & passes(rule)
    return ok


def failed_rules(rules: Rules) -> Column:
    """Array of the names of the rules a row fails, in rule order."""
    names = [F.when(~passes(rule), F.lit(name)) for name, rule in rules.items()]
    return F.filter(F.array(*names), lambda n: n.isNotNull())


def keep_passing(df: DataFrame, rules: Rules) -> DataFrame:
    return df.where(passes_all(rules))


def keep_failing(df: DataFrame, rules: Rules) -> DataFrame:
    return df.where(~passes_all(rules))


def gate_summary(df: DataFrame, rules: Rules) -> DataFrame:
    """Per rule: input rows, rows passing it and rows failing it."""
    aggs = [F.count("*").alias("_input")]
    aggs += [F.count_if(passes(rule)).alias(f"_kept_{i}") for i, rule in enumerate(rules.values())]
    totals = df.agg(*aggs)
    per_rule = [
        F.struct(F.lit(name).alias("rule_name"), F.col(f"_kept_{i}").alias("kept_rows"))
        for i, name in enumerate(rules)
    ]
    exploded = totals.select("_input", F.explode(F.array(*per_rule)).alias("r"))
    return exploded.select(
        F.col("r.rule_name").alias("rule_name"),
        F.col("_input").alias("input_rows"),
        F.col("r.kept_rows").alias("kept_rows"),
        (F.col("_input") - F.col("r.kept_rows")).alias("dropped_rows"),
    )


def failure_counts(df: DataFrame, rules: Rules, any_name: str = "all") -> DataFrame:
    """Per rule: rows failing it; plus one row ``any_name`` counting rows failing any rule."""
    named = dict(rules)
    aggs = [F.count_if(~passes(rule)).alias(f"_f{i}") for i, rule in enumerate(named.values())]
    aggs.append(F.count_if(~passes_all(named)).alias("_any"))
    totals = df.agg(*aggs)
    per_rule = [
        F.struct(F.lit(name).alias("rule_name"), F.col(f"_f{i}").alias("failed_rows"))
        for i, name in enumerate(named)
    ]
    per_rule.append(F.struct(F.lit(any_name).alias("rule_name"), F.col("_any").alias("failed_rows")))
    return totals.select(F.explode(F.array(*per_rule)).alias("r")).select("r.*")


def observe_gate(df: DataFrame, rules: Rules, name: str = "quality_gate") -> tuple[DataFrame, Observation]:
    """Attach metrics counting input rows and failures per rule, filled in by the next action.

    The returned DataFrame keeps every row; apply ``keep_passing`` after it. Metric names are
    ``input_rows`` and ``dropped:<rule>``.
    """
    obs = Observation(name)
    metrics = [F.count("*").alias("input_rows")]
    metrics += [F.count_if(~passes(rule)).alias(f"dropped:{rule_name}") for rule_name, rule in rules.items()]
    return df.observe(obs, *metrics), obs
