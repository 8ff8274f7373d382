"""Dropping rows that can't match before a join."""

from motionframe.llm import tables


def test_possible_matches_keep_all_wanted_rows_and_broadcast_little(spark, monkeypatch):
    broadcast = []
    monkeypatch.setattr(tables.F, "broadcast", lambda df: broadcast.append(df) or df)
    rows, wanted = spark.range(100_000), spark.range(0, 100_000, 50)
    kept = tables.possible_matches(rows, "id", wanted)
    assert kept.columns == ["id"]
    assert kept.where("id % 50 = 0").count() == 2000 and kept.count() < 2500
    many = tables.possible_matches(rows, "id", spark.range(3_000_000))
    assert many.count() == 100_000 and broadcast[-1].count() <= tables.SLOTS // 64
