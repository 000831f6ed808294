"""All of the library's access to PySpark's private JVM handles. Not compatible with Spark Connect."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

_ELEMENTS_PER_CALL = 10_000


def java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def array_as_strings(spark: SparkSession, array) -> Iterator[str]:
    """Yield the elements of a Java array as strings, fetched in batches to avoid one JVM call per element."""
    elements = java_class(spark, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        array
    )
    for start in range(0, len(array), _ELEMENTS_PER_CALL):
        yield from elements.slice(start, start + _ELEMENTS_PER_CALL).mkString(
            "\0"
        ).split("\0")


def hadoop_configuration(spark: SparkSession):
    return spark._jsparkSession.sessionState().newHadoopConf()


def clone_session(spark: SparkSession) -> SparkSession:
    """Return a session that inherits this session's configuration. Changes to it do not affect the original."""
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())


def logical_operator_names(df: DataFrame) -> Iterator[str]:
    """Yield the logical plan's operator names from root to source, following the left side of joins."""
    node = df._jdf.queryExecution().analyzed()
    yield node.nodeName()
    while (children := node.children()).nonEmpty():
        node = children.head()
        yield node.nodeName()


def executed_plan_metrics(
    collected_df: DataFrame, metrics: tuple[str, ...]
) -> list[tuple[str, dict[str, int]]]:
    """Return the name and requested metrics of each operator executed by a ``collect``, in pre-order."""

    def walk(node) -> Iterator[tuple[str, dict[str, int]]]:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif name.endswith("QueryStage"):
            yield from walk(node.plan())
        else:
            node_metrics = node.metrics()
            children = node.children()
            yield name, {
                key: (
                    node_metrics.apply(key).value() if node_metrics.contains(key) else 0
                )
                for key in metrics
            }
            for index in range(children.size()):
                yield from walk(children.apply(index))

    return list(walk(collected_df._jdf.queryExecution().executedPlan()))
