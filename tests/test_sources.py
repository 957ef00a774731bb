"""Tests for file I/O, versioned folders and the database. Malformed files and credentials are synthetic test data."""

import csv
import json
import os
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from dealsift import schemas
from dealsift.functions.leads import lead_sort_order
from dealsift.operators import snapshots
from dealsift.plans import imports, serve
from dealsift.queries.workspace import RUN_TIME
from dealsift.session import session_settings
from dealsift.sources import csv_files, files, inputs, scratch, versions
from dealsift.sources.database import LeadDatabase
from dealsift.sources.tables import conform_schema, fingerprint, read_table
from dealsift.sources.versions import (
    QUARANTINE,
    ROWS,
    KeyedTable,
    Table,
    VersionedFolder,
)
from tests.support import SimulatedCrash, assert_same_rows, make_df, shuffled_columns

PAIR_SCHEMA = schemas.columns(key=schemas.INT, text=schemas.TEXT)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " x ",
    "N/A",
    "null",
    '"',
    '""',
    "\\",
    'a\\"b',
    "a,b",
    "a\r\nb",
    "\r",
    "\n",
    "#x",
    "₹🚀",
    "\0",
]


def make_pairs_df(spark, *rows):
    return make_df(
        spark, PAIR_SCHEMA, [dict(zip(PAIR_SCHEMA.names, row)) for row in rows]
    )


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    schema = schemas.texts("first", "last")
    rows = [
        {"first": first, "last": last}
        for first in EDGE_CASE_TEXTS
        for last in EDGE_CASE_TEXTS
    ]
    csv_files.write_csv(make_df(spark, schema, rows), str(tmp_path / "out"))
    assert_same_rows(csv_files.read_csv(spark, str(tmp_path / "out"), schema), rows)


def test_csv_load_maps_columns_by_header_and_orders_files_by_mtime(spark, tmp_path):
    for name, age, body in [
        ("a.csv", 1, b"Late,3\r\n"),
        ("b.csv", 9, b'"One\nline",1\nTwo,2\n'),
    ]:
        (tmp_path / name).write_bytes(
            b"startup_name,id" + body[body.rindex(b",") + 2 :] + body
        )
        os.utime(tmp_path / name, (100 - age, 100 - age))
    lines = inputs.read_staged_lines(
        spark, str(tmp_path), VersionedFolder(spark, tmp_path / "_reports")
    )
    assert lines.schema.simpleString() == schemas.STAGED_LEADS.simpleString()
    expected = [
        (1, "1", "One\nline", None),
        (2, "2", "Two", None),
        (3, "3", "Late", None),
    ]
    assert_same_rows(lines.select("line_id", "id", "startup_name", "city"), expected)
    assert lines.select("load_id").distinct().count() == 2


def test_csv_import_uses_per_file_headers_and_quarantines_only_invalid_files(
    spark, tmp_path
):
    extra_columns = ",".join(f"extra {i}" for i in range(40))
    valid_files = {
        "marked.csv": "\ufeffid,days_since_funding,line_id\na,7.0,5\n".encode(),
        "other order +1.csv": b'note,city,id,ID\nx," N/A, ""or"" \\\nso ",b,B\n\ny,,c',
        "wide.csv": f"{extra_columns},id\n{extra_columns},d\n".encode(),
        "header only.csv": b"id\n",
    }
    invalid_files = {
        "empty": b"",
        "not_utf8": b"id\n\xff\xfe\n",
        "no_known_columns": b"a,b\n1,2\n",
        "cut_off": b'id,city\ne,Pune\nf,"cut',
        "too_many_fields": b"id,city\ng,Pune,more\n",
    }
    input_dir = tmp_path / "inbox"
    output = VersionedFolder(spark, tmp_path / "output")
    input_dir.mkdir()
    for name, content in (
        valid_files
        | {f"{reason}.csv": content for reason, content in invalid_files.items()}
    ).items():
        (input_dir / name).write_bytes(content)

    imported = imports.import_lead_csv(str(input_dir), output, RUN_TIME)
    expected = [("a", 5, 7, None, 14), ("b", None, None, ' N/A, "or" \\\nso ', 14)]
    expected += [("c", None, None, None, 14), ("d", None, None, None, 15)]
    assert_same_rows(
        imported.select(
            "id", "line_id", "days_since_funding", "city", "absent_columns"
        ),
        expected,
    )
    quarantined = output.latest().read(QUARANTINE).collect()
    assert {Path(file_path).stem: status for file_path, status in quarantined} == {
        reason: reason for reason in invalid_files
    }
    typed_leads = inputs.read_typed_leads(spark, str(input_dir), RUN_TIME, output)
    assert_same_rows(typed_leads, imported.select(*schemas.LEAD_FIELDS).collect())
    assert_same_rows(output.find("unreadable-csv").read(QUARANTINE), quarantined)


def test_snapshot_file_report_includes_zero_byte_files(spark, tmp_path):
    for name, content in {
        "good one.json": '[7, {"city": "Pune"}]',
        "void.json": "",
        "cut.json": "[{",
    }.items():
        (tmp_path / name).write_text(content)
        os.utime(tmp_path / name, (86_400, 86_400))
    elements = snapshots.split_snapshots(
        inputs.read_snapshot_files(spark, str(tmp_path))
    )
    assert_same_rows(
        snapshots.build_file_report(elements).drop("file_id"),
        [("ok", 2, 1, 0), ("empty", 0, 0, 0), ("malformed", 0, 0, 0)],
    )
    assert_same_rows(
        snapshots.extract_snapshot_records(elements).select(
            "written_at", "pos", "city"
        ),
        [(datetime(1970, 1, 2), 2, "Pune")],
    )


def test_export_is_quoted_date_stamped_and_sorted_across_part_files(
    spark, awkward_tables, as_on_a_cluster, tmp_path
):
    leads = read_table(spark, awkward_tables, "stored_leads")
    serve.export_leads(leads, VersionedFolder(spark, tmp_path), date(2026, 4, 25))
    part_files = sorted(tmp_path.glob("*/startup_funding_2026-04-25.csv/*.csv"))
    exported = []
    for part_file in part_files:
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file, quoting=csv.QUOTE_STRINGS)
        assert header == schemas.EXPORTED_LEAD.names and all(
            isinstance(value, str) for row in rows for value in row
        )
        exported += [(row[0], row[-1]) for row in rows]
    assert len(part_files) > 1
    assert exported == [
        (lead.startup_name, lead.article_url or "")
        for lead in leads.orderBy(*lead_sort_order()).collect()
    ]


def test_dashboard_json_contains_numeric_kpis_and_sorted_lists(spark, tmp_path):
    rows = [{"sector": "SaaS", "lead_priority": "HIGH", "lead_score": 3}] * 2 + [
        {"funding_amount_usd_mn": 1.5}
    ]
    serve.publish_dashboard(
        make_df(spark, schemas.LEAD, rows), VersionedFolder(spark, tmp_path)
    )
    (json_path,) = tmp_path.glob(f"*/{serve.DOCUMENT}/*.json")
    assert json.loads(json_path.read_text()) == {
        "total_startups": 3,
        "total_funding_usd_mn": 1.5,
        "avg_lead_score": 3.0,
        "new_this_week": 0,
        "high_priority": 2,
        "top_sectors": [{"sector": "SaaS", "count": 2}, {"sector": None, "count": 1}],
        "top_cities": [{"city": None, "count": 3}],
        "funding_trend": [{"date_published": None, "total_funding": 1.5}],
        "priority_distribution": [
            {"priority": "HIGH", "count": 2},
            {"priority": None, "count": 1},
        ],
    }


def test_conform_schema_adds_missing_and_drops_extra_columns(spark):
    assert_same_rows(
        conform_schema(spark.sql("SELECT 'x' AS extra, '7' AS key"), PAIR_SCHEMA),
        [(7, None)],
    )


def test_fingerprint_depends_on_content_but_not_row_order(spark):
    row_a, row_b = (1, "a"), (2, "b")
    fingerprints = [
        fingerprint(make_pairs_df(spark, *rows))
        for rows in ([row_a, row_b], [row_b, row_a], [row_a, row_a], [])
    ]
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 3


def test_fingerprint_distinguishes_null_positions(spark):
    schema = schemas.texts("first", "last")
    assert fingerprint(make_df(spark, schema, [{"first": "a"}])) != fingerprint(
        make_df(spark, schema, [{"last": "a"}])
    )


def test_interrupted_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path, PAIR_SCHEMA)
    assert table.read().collect() == []
    table.append(make_pairs_df(spark, (1, "a")), "first")
    with pytest.raises(SimulatedCrash), table.commit("second") as version:
        version.write(ROWS, make_pairs_df(spark, (2, "b")))
        raise SimulatedCrash
    snapshot_df = table.read()
    assert table.find("first") and not table.find("second")
    table.append(make_pairs_df(spark, (3, "c")), "second")
    table.compact()
    assert_same_rows(snapshot_df, [(1, "a")])
    assert_same_rows(table.read(), [(1, "a"), (3, "c")])


def test_table_initialization_from_existing_data_is_idempotent(spark, tmp_path):
    make_pairs_df(spark, (1, "a")).write.parquet(str(tmp_path / "old data"))
    table = Table(spark, tmp_path / "table", PAIR_SCHEMA)
    with pytest.raises(FileNotFoundError):
        table.start_from(str(tmp_path / "mistyped"))
    table.start_from(str(tmp_path / "old data"))
    table.append(make_pairs_df(spark, (2, "b")))
    table.start_from(str(tmp_path / "old data"))
    assert_same_rows(
        Table(spark, tmp_path / "table", PAIR_SCHEMA).read(), [(1, "a"), (2, "b")]
    )


def test_upsert_keeps_latest_row_per_key_before_and_after_merge(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_VERSIONS", 2)
    table = KeyedTable(spark, tmp_path, PAIR_SCHEMA, ["key"])
    expected = {}
    for updates in [{1: "a", 2: "b"}, {2: "c", 3: "d"}, {3: None}, {1: "e"}, {}]:
        table.upsert(make_pairs_df(spark, *updates.items()).coalesce(1))
        expected |= updates
        assert_same_rows(table.read(), expected.items())
    assert "merge" in [version.mode for version in table.current()]
    assert_same_rows(
        table.lookup(make_pairs_df(spark, (1, "x"), (1, "y"), (9, "z"))), [(1, "e")]
    )


def test_small_upsert_does_not_shuffle_or_rewrite_large_keyed_table(
    spark, as_on_a_cluster, tmp_path
):
    existing_rows = {key: f"text {key * 7919}" for key in range(20_000)}
    make_pairs_df(spark, *existing_rows.items()).write.parquet(
        str(tmp_path / "old data")
    )
    table = KeyedTable(spark, tmp_path / "new table", PAIR_SCHEMA, ["key"])
    updates = make_pairs_df(spark, (5, "new"), (-1, "added"))
    table.start_from(str(tmp_path / "old data"))
    (base_version,) = table.current()
    assert shuffled_columns(table.lookup(updates)) == {"key"}
    table.upsert(updates)
    assert table.current()[-1] == base_version and shuffled_columns(table.read()) == {
        "key"
    }
    assert dict(table.read().collect()) == existing_rows | {5: "new", -1: "added"}


def test_temporary_results_use_checkpoint_dir_and_cleanup_preserves_other_files(
    spark, tmp_path
):
    (tmp_path / "kept").touch()
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(
            spark, {"spark.checkpoint.dir": str(tmp_path)}
        ), scratch.temporary_results():
            assert str(tmp_path) in scratch.materialize(spark.range(3)).inputFiles()[0]
    assert list(Path(tmp_path).iterdir()) == [tmp_path / "kept"]
    with pytest.raises(FileExistsError):
        files.TemporaryFolder(spark, str(tmp_path))


def test_materialize_limits_parquet_row_group_size(spark):
    (file,) = scratch.materialize(
        spark.range(10, numPartitions=1), rows_per_group=4
    ).inputFiles()
    assert pq.read_metadata(file).num_row_groups == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_publish_inserts_only_new_leads_and_is_idempotent_on_task_retry(
    spark, monkeypatch
):
    database = LeadDatabase.embedded(spark)
    assert (
        database.publish(make_df(spark, schemas.LEAD, [{"id": "a", "city": "Pune"}]))
        == 1
    )

    original_write = LeadDatabase._write
    retried_tables = []

    def write_with_simulated_retry(self, df, table):
        original_write(self, df, table)
        if not retried_tables and not df.isEmpty():
            retried_tables.append(table)
            original_write(self, df, table)

    monkeypatch.setattr(LeadDatabase, "_write", write_with_simulated_retry)
    assert (
        database.publish(
            make_df(spark, schemas.LEAD, [{"id": "a", "city": "Kochi"}, {"id": "b"}])
        )
        == 1
    )
    assert retried_tables
    assert_same_rows(
        database.read(spark).select("id", "city"), [("a", "Pune"), ("b", None)]
    )


def test_database_is_configured_from_session_settings(spark):
    assert LeadDatabase.from_session(spark) is None
    with session_settings(
        spark,
        {
            "spark.dealsift.jdbc.url": "jdbc:x://db.example",
            "spark.dealsift.jdbc.password": "made-up",
        },
    ):
        database = LeadDatabase.from_session(spark, table="sales")
    assert database == LeadDatabase(
        "jdbc:x://db.example", "sales", {"password": "made-up"}
    )
    assert "made-up" not in repr(database)
