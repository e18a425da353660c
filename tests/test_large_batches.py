"""Test that a batch with many keys skips range predicates and shuffles only the matching stored rows."""

from cashtide.sources.tables import KeyedTable


def test_large_batch_shuffles_only_matching_rows(
    spark, tmp_path, monkeypatch, as_if_large, shuffled
):
    monkeypatch.setattr("cashtide.sources.tables._BYTES_WORTH_SKIPPING", 0)
    df = spark.range(100_000).selectExpr(
        "string(nullif(id, 0)) AS key", "id", "sha2(string(id), 512) AS bulk"
    )
    table = KeyedTable(spark, str(tmp_path), ["key"], df.schema)
    table.replace(df)
    table.upsert(df.where("id = 20"), touched=df.where("id IN (20, 40)"))
    matched_df = table.matching(df.where("id % 20 = 0"))
    matched_rows = []
    assert 0 < shuffled(lambda: matched_rows.extend(matched_df.collect())) < 2_000_000
    assert sorted(row.id for row in matched_rows) == [
        i for i in range(0, 100_000, 20) if i != 40
    ]
    assert " >= " not in matched_df._jdf.queryExecution().optimizedPlan().toString()
