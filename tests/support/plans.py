"""Helpers for inspecting Spark query plans."""

import math

from pyspark.sql import DataFrame

# Without these settings, Spark would broadcast the small test tables and coalesce their
# partitions, hiding the plans it uses for large tables.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan once ``df`` has been collected."""
    plan_lines, skipped_depth = [], math.inf
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if depth < skipped_depth:
            skipped_depth = depth if "== Initial Plan ==" in line else math.inf
            plan_lines.append(line)
    return "\n".join(plan_lines)


def count_shuffled_rows(df: DataFrame) -> int:
    """Collect the DataFrame and return the total number of shuffle records written."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        nodes += [children.apply(i) for i in range(children.size())]
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif name == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total
