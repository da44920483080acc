from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import assert_true, col

from lapledger.operators.columns import SchemaConflict
from lapledger.scratch import materialize, scratch_scope, get_checkpoint_dir
from lapledger.sources.dataset import Dataset
from lapledger.sources.delta import DeltaTable
from lapledger.sources.tables import Table
from lapledger.streaming.upserts import compact_table
from tests.builders import make_dataframe
from tests.comparing import collect_sorted_rows

SPARK_ERRORS = (Py4JJavaError, PySparkException)


def list_files(directory: Path) -> set[Path]:
    return {path for path in directory.rglob("*") if path.is_file()}


@pytest.fixture
def table(spark, tmp_path) -> Table:
    populated_table = Table(spark, str(tmp_path))
    populated_table.append(make_dataframe(spark, "id long, name string", [(1, "a")]))
    return populated_table


def reopen_and_read(table: Table) -> list[tuple]:
    return collect_sorted_rows(Table(table.spark, table.location).read())


def test_missing_or_empty_location_returns_empty_dataframe_with_declared_schema(
    spark, tmp_path
):
    schema = make_dataframe(spark, "id long", []).schema
    for location in (tmp_path, tmp_path / "missing"):
        missing_table = Table(spark, str(location), schema)
        assert not missing_table.exists()
        assert (missing_table.read().schema, missing_table.read().count()) == (
            schema,
            0,
        )
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_append_resolves_columns_by_name_and_evolves_schema_without_rewrite(
    spark, table, tmp_path
):
    files_before = list_files(tmp_path)
    table.append(make_dataframe(spark, "extra boolean, ID long", [(True, 2)]))
    assert files_before < list_files(tmp_path)
    assert table.read().columns == ["id", "name", "extra"]
    assert (
        collect_sorted_rows(table.read())
        == reopen_and_read(table)
        == [(1, "a", None), (2, None, True)]
    )


def test_append_rejects_type_conflict_before_writing(spark, table, tmp_path):
    files_before = list_files(tmp_path)
    with pytest.raises(SchemaConflict, match="id is stored as bigint"):
        table.append(make_dataframe(spark, "id double", [(2.0,)]))
    assert list_files(tmp_path) == files_before


def test_append_missing_skips_empty_write_but_empty_append_evolves_schema(
    spark, table, tmp_path
):
    files_before = list_files(tmp_path)
    assert table.append_missing(table.read(), ["id"]).count() == 0
    assert list_files(tmp_path) == files_before
    table.append(make_dataframe(spark, "extra boolean", []))
    assert reopen_and_read(table) == [(1, "a", None)]


def test_overwrite_can_read_from_target_table(table):
    original_df = table.read()
    table.overwrite(original_df.select((col("id") + 0.5).alias("id")))
    assert reopen_and_read(table) == [(1.5,)]
    assert collect_sorted_rows(original_df) == [(1, "a")]
    assert table.unused_folders() == [f"{table.location}/generation=0/batch=1"]


@pytest.mark.parametrize("write", [Table.append, Table.overwrite])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    with pytest.raises(SPARK_ERRORS):
        write(table, spark.range(0, 8, 1, 4).where(assert_true(col("id") < 7).isNull()))
    assert reopen_and_read(table) == [(1, "a")]
    table.append(make_dataframe(spark, "id long", [(2,)]))
    assert reopen_and_read(table) == [(1, "a"), (2, None)]


def test_batch_without_success_marker_is_ignored(spark, table, tmp_path):
    table.overwrite(make_dataframe(spark, "id long", [(2,)]))
    (tmp_path / "generation=1" / "batch=2" / "_SUCCESS").unlink()
    assert reopen_and_read(table) == [(1, "a")]


def test_direct_parquet_read_returns_only_current_rows_after_expire(spark, table):
    table.overwrite(make_dataframe(spark, "id long", [(2,)]))
    table.append(make_dataframe(spark, "id long", [(2,), (3,)]))
    assert spark.read.parquet(table.location).count() == 4
    for _ in range(2):
        assert Table(spark, table.location).expire() == []
        assert (
            collect_sorted_rows(spark.read.parquet(table.location), "id")
            == reopen_and_read(table)
            == [(2,), (2,), (3,)]
        )


def test_expire_reports_but_does_not_delete_batches_from_other_runs(spark, tmp_path):
    external_batch_dir = tmp_path / "generation=0" / "batch=1"
    spark.range(3).write.parquet(str(external_batch_dir))
    Table(spark, str(tmp_path)).overwrite(spark.range(1))
    assert Table(spark, str(tmp_path)).expire() == [str(external_batch_dir)]
    assert external_batch_dir.exists()


def test_compaction_writes_new_generation_visible_only_after_commit(spark, tmp_path):
    seeded_table = Table(spark, str(tmp_path), seed=spark.range(-5, 1))
    seeded_table.append(spark.range(100, 20_000))
    for start in range(3):
        seeded_table.append(spark.range(start, start + 1, 1, 1))
    rows_without_seed = reopen_and_read(seeded_table)
    rows_with_seed = collect_sorted_rows(seeded_table.read())
    compact_table(seeded_table, "id")
    compacted_dir = tmp_path / "generation=1" / "batch=5"
    assert [marker.name for marker in compacted_dir.glob("_*")] == ["_SUCCESS"]
    assert (
        collect_sorted_rows(seeded_table.read())
        == collect_sorted_rows(spark.read.parquet(str(compacted_dir)))
        == rows_with_seed
    )
    assert len(seeded_table.read().inputFiles()) == 1
    assert len(seeded_table.unused_folders()) == 4
    (compacted_dir / "_SUCCESS").unlink()
    assert reopen_and_read(seeded_table) == rows_without_seed
    assert collect_sorted_rows(seeded_table.read()) == rows_with_seed


def test_compaction_is_noop_for_missing_or_single_batch_table(spark, tmp_path):
    target_table = Table(spark, str(tmp_path))
    compact_table(target_table, "id")
    target_table.append(spark.range(3))
    files_before = list_files(tmp_path)
    compact_table(target_table, "id")
    assert list_files(tmp_path) == files_before


def test_existing_parquet_dataset_is_adopted_in_place(spark, tmp_path):
    make_dataframe(spark, "id long, year int", [(1, 2023)]).write.partitionBy(
        "year"
    ).parquet(str(tmp_path / "old"))
    legacy_table = Table(spark, str(tmp_path / "old"))
    legacy_table.append(make_dataframe(spark, "id long, year int", [(2, 2024)]))
    assert reopen_and_read(legacy_table) == [(1, 2023), (2, 2024)]
    legacy_table.overwrite(legacy_table.read().where("id = 2"))
    assert reopen_and_read(legacy_table) == [(2, 2024)]
    assert legacy_table.expire() == [f"{legacy_table.location}/year=2023"]


def test_table_supports_orc_format(spark, tmp_path):
    for schema, row in [("id long", (1,)), ("id long, name string", (2, "b"))]:
        Table(spark, str(tmp_path), file_format="orc").append(
            make_dataframe(spark, schema, [row])
        )
    assert collect_sorted_rows(
        Table(spark, str(tmp_path), file_format="orc").read()
    ) == [(1, None), (2, "b")]
    assert any(tmp_path.rglob("*.orc"))


def test_read_or_create_writes_only_if_table_is_missing(spark, tmp_path):
    new_table = Table(spark, str(tmp_path))
    assert collect_sorted_rows(new_table.read_or_create(spark.range(1))) == [(0,)]
    assert collect_sorted_rows(new_table.read_or_create(spark.range(5))) == [(0,)]


def test_unreadable_table_is_not_treated_as_missing(spark, tmp_path):
    # Simulate a corrupt Parquet file.
    (tmp_path / "part-0.parquet").write_text("this is not a Parquet file")
    with pytest.raises(SPARK_ERRORS):
        Table(spark, str(tmp_path)).read_or_create(spark.range(1))
    assert list_files(tmp_path) == {tmp_path / "part-0.parquet"}


def test_reading_delta_table_as_parquet_raises(spark, tmp_path):
    (tmp_path / "_delta_log").mkdir()
    with pytest.raises(ValueError, match="Delta"):
        Table(spark, str(tmp_path)).read()


def test_delta_table_delegates_commits_and_schema_evolution_to_delta_lake(
    spark, tmp_path, monkeypatch
):
    """Check the save calls with a Parquet-backed fake, since the Delta package is not a dependency."""
    save_calls = []

    def fake_save(writer, path, format, mode, **options):
        save_calls.append((format, mode, options))
        writer.parquet(path, mode)
        Path(path, "_delta_log").mkdir(exist_ok=True)

    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    monkeypatch.setattr(
        DataFrameReader,
        "load",
        lambda reader, path, format, versionAsOf: reader.parquet(path),
    )
    monkeypatch.setattr(
        spark,
        "sql",
        lambda query: make_dataframe(spark, "version long", [(len(save_calls) - 1,)]),
    )
    delta_table = DeltaTable(spark, str(tmp_path / "delta"))
    assert not delta_table.exists()
    delta_table.append(spark.range(1))
    assert collect_sorted_rows(delta_table.append_missing(spark.range(2), ["id"])) == [
        (1,)
    ]
    assert collect_sorted_rows(delta_table.overwrite(spark.range(5, 6))) == [(5,)]
    assert save_calls[:2] == [("delta", "append", {"mergeSchema": True})] * 2
    assert save_calls[2:] == [("delta", "overwrite", {"overwriteSchema": True})]


def test_missing_dataset_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Dataset(spark, str(tmp_path / "missing"))


def test_materialize_writes_to_checkpoint_dir_and_cleans_up_on_scope_exit(spark):
    with scratch_scope():
        materialized_file = Path(
            urlsplit(materialize(spark.range(3)).inputFiles()[0]).path
        )
        assert materialized_file.exists()
        assert materialized_file.is_relative_to(
            urlsplit(get_checkpoint_dir(spark)).path
        )
    assert not materialized_file.parent.exists()


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    def make_cluster_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))
