"""Connected components when rows dealt by keys come in more partitions than asked for."""

from txlake.llm.components import components


def test_each_node_has_one_root_however_keys_are_dealt(spark, monkeypatch):
    links = spark.createDataFrame([(i, i + 3) for i in range(60)], "a long, b long")
    plain = type(links).repartition
    monkeypatch.setattr(type(links), "repartition", lambda self, count, *keys: plain(self, max(count, 7) if keys else count, *keys))
    found = [(r.node, r.root) for r in components(links).collect()]
    assert sorted(found) == [(i, i % 3) for i in range(63)]
