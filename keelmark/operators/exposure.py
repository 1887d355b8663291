"""Exposure groups: routes connected through shared futures products."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keelmark.frames import Materialize, aliased_expressions
from keelmark.operators.components import connected_components
from keelmark.operators.skew import salted_join


def find_exposure_groups(routes: DataFrame, materialize: Materialize) -> DataFrame:
    """Assign each route to a group of routes transitively connected by shared products. Triggers Spark jobs.

    Products are the nodes and routes the edges, which avoids a self-join of routes on product. A single
    product or group can account for most routes, so the joins are salted to handle skew.
    """
    edges = routes.selectExpr(
        "route",
        "concat('dest:', dest_product) AS a",
        "concat('hire:', freight_product) AS b",
    )
    components = connected_components(edges.select("a", "b"), materialize)
    members = salted_join(edges, components.toDF("a", "component"), ["a"])
    groups = members.groupBy("component").agg(
        *aliased_expressions(
            group_route="min(route)",
            group_routes="count(*)",
            dest_products="count(DISTINCT a)",
            freight_products="count(DISTINCT b)",
        )
    )
    return salted_join(
        members.select("route", "component"), materialize(groups), ["component"]
    ).drop("component")
