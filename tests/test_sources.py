import pytest
from pyspark.sql.types import StructType

from creditloom.errors import MissingInputError
from creditloom.plans import loading
from creditloom.runtime import create_local_df
from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.tables import read_table


def test_load_sources_checks_inputs_before_writing_and_is_idempotent(spark, tmp_path):
    schemas = {
        "loans": StructType.fromDDL("sk_id_curr long, amount double, kind string")
    }
    (tmp_path / "Loans.csv").write_text(
        "SK_ID_CURR,AMOUNT,KIND\n1,-2.5,né\n1,-2.5,né\n2,NA,\n"
    )
    output = tmp_path / "tables"
    with pytest.raises(MissingInputError, match="cards.csv"):
        loading.load_sources(
            spark, str(tmp_path), str(output), schemas | {"cards": StructType()}
        )
    assert not output.exists()
    for _ in range(2):
        stats_df = loading.load_sources(spark, str(tmp_path), str(output), schemas)
        assert sorted(stats_df.collect()) == [
            ("loans", "amount", "double", 3, 1, 5.0),
            ("loans", "kind", "string", 3, 1, 4.0),
            ("loans", "sk_id_curr", "bigint", 3, 0, 2.0),
        ]


def test_upserts_match_reference_dict_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], buckets=2)
    with pytest.raises(MissingInputError):
        table.read()
    expected = {}
    for batch in range(5):
        changes = {batch: batch, batch % 2: batch, None: batch}
        assert table.upsert(
            create_local_df(spark, changes.items(), "key int, v int"), f"a/b-{batch}"
        )
        expected |= changes
        assert dict(table.read().collect()) == expected and table.read().count() == len(
            expected
        )
    assert not table.upsert(
        create_local_df(spark, [(0, -1)], "key int, v int"), "a/b-0"
    )
    assert len(list(tmp_path.glob("_commits/*-snapshot-*"))) >= 3
    live_files = table.read().inputFiles()
    assert table.superseded() and not any(
        old in f for old in table.superseded() for f in live_files
    )
    assert table.read(
        among=create_local_df(spark, [(1,), (1,)], "key int")
    ).collect() == [(1, 3)]


def test_single_key_upsert_and_lookup_touch_only_one_bucket(spark, tmp_path, capsys):
    table = KeyedTable(spark, str(tmp_path), ["id"], buckets=8)
    table.upsert(spark.range(400).selectExpr("id", "0 AS v"), "base")
    base_dirs = set(tmp_path.glob("data/*/*"))
    key_df = spark.range(7, 8)
    for batch in range(1, 4):
        table.upsert(key_df.selectExpr("id", f"{batch} AS v"), str(batch))
    new_dirs = set(tmp_path.glob("data/*/*")) - base_dirs
    [bucket] = {path.parent for path in new_dirs}
    assert len(base_dirs) == 8 and any("snapshot" in path.name for path in new_dirs)

    actual = table.read(among=key_df)
    assert actual.collect() == [(7, 3)] and all(
        f"{bucket}/" in f for f in actual.inputFiles()
    )
    actual.explain("formatted")
    assert "GreaterThanOrEqual(id,7)" in capsys.readouterr().out
    assert dict(table.read().collect()) == dict.fromkeys(range(400), 0) | {7: 3}
