"""The product graph: directed edges from rules, and typed nodes.

Each rule gives one edge from its smallest antecedent item to its smallest
consequent item, weighted by lift. When several rules give one edge, or one
item appears in several rules, the rule latest in rule order wins - a
``max_by`` over the rule position, so no global sort is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.rules import rule_position, top_rules


def graph_edges(rules: DataFrame) -> DataFrame:
    """``src, dst, weight`` for every distinct edge of the given rules."""
    return (
        rules.select(
            F.array_min("antecedent").alias("src"),
            F.array_min("consequent").alias("dst"),
            "lift",
            rule_position().alias("pos"),
        )
        .groupBy("src", "dst")
        .agg(F.max_by("lift", "pos").alias("weight"))
    )


def graph_nodes(rules: DataFrame) -> DataFrame:
    """``node, node_type``: every item of the rules, typed by its side in the latest rule."""
    pos = rule_position().alias("pos")
    sides = rules.select(F.explode("antecedent").alias("node"), F.lit("antecedent").alias("node_type"), pos).unionByName(
        rules.select(F.explode("consequent").alias("node"), F.lit("consequent").alias("node_type"), pos)
    )
    return sides.groupBy("node").agg(F.max_by("node_type", "pos").alias("node_type"))


def top_rule_graph(rules: DataFrame, top_n: int | None = 20) -> tuple[DataFrame, DataFrame]:
    """Edges and nodes of the first ``top_n`` rules (all rules when ``None``)."""
    taken = rules if top_n is None else top_rules(rules, top_n)
    return graph_edges(taken), graph_nodes(taken)
