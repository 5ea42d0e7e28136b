"""Connected components, settled in one task or turn by turn."""

from pyspark.sql import functions as F

from streamkeel.llm import components


def test_small_graphs_need_no_turns(spark, monkeypatch):
    """Three long chains whose edges are far apart in the table."""
    edges = spark.range(3000).selectExpr("id AS a", "id + 3 AS b").repartition(16, F.hash("a"))
    written = []
    monkeypatch.setattr(components, "saved", lambda table, purpose, save=components.saved: written.append(purpose) or save(table, purpose))

    def found():
        written.clear()
        return {r["node"]: r["component"] for r in components.connected_components(edges).collect()}

    assert found() == {node: node % 3 for node in range(3003)} and len(written) == 2
    monkeypatch.setattr(components, "TASK_EDGES", 0)
    assert found() == {node: node % 3 for node in range(3003)} and len(written) > 2
