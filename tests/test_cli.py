"""End-to-end CLI tests in which each stage reads the previous stage's output."""

import json
from pathlib import Path

import pytest

from dealsift.cli import main
from dealsift.sources.database import LeadDatabase
from dealsift.sources.stores import Store
from dealsift.sources.tables import table_path
from dealsift.streaming import ingest, monitors
from tests.support import assert_same_rows, table_rows

RUN_TIMESTAMP = "2026-04-25 18:30:00"


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command with keyword options and returns its stdout lines."""

    def run_command(command, /, status=0, **options):
        flags = [
            f"--{key.replace('_', '-')}" + ("" if value is True else f"={value}")
            for key, value in options.items()
        ]
        assert main([command, *flags]) == status
        return capsys.readouterr().out.splitlines()

    return run_command


@pytest.fixture
def store(run, small_tables, tmp_path):
    root = tmp_path / "store"
    run(
        "init",
        store=root,
        initial_leads=table_path(small_tables, "stored_leads"),
        initial_archive=table_path(small_tables, "raw_archive"),
    )
    return root


def test_individual_stages_insert_same_articles_as_refresh(
    spark, run, small_tables, tmp_path
):
    pages = table_path(small_tables, "fetched_pages")
    staged_dir = tmp_path / "staged"
    refresh_dir = tmp_path / "whole"
    (snapshots_path,) = run("scrape", pages=pages, output=tmp_path / "raw")
    (cleaned_path,) = run(
        "clean-scraped",
        snapshots=tmp_path / "raw",
        output=tmp_path / "clean",
        run_time=RUN_TIMESTAMP,
    )
    (scored_path,) = run(
        "score", leads=cleaned_path, store=staged_dir, output=tmp_path / "scored"
    )
    run("load-leads", lines=scored_path, store=staged_dir)
    run("load-archive", files=snapshots_path, store=staged_dir, run_time=RUN_TIMESTAMP)

    run("refresh", pages=pages, store=refresh_dir, run_time=RUN_TIMESTAMP)
    archive_dfs = [
        Store(spark, root).archive.read().drop("origins")
        for root in (staged_dir, refresh_dir)
    ]
    assert_same_rows(archive_dfs[0], archive_dfs[1].collect())
    expected = (
        Store(spark, refresh_dir)
        .leads.read()
        .select("article_url", "scraped_at")
        .collect()
    )
    assert len(expected) > 10
    assert_same_rows(
        Store(spark, staged_dir).leads.read().select("article_url", "scraped_at"),
        expected,
    )


def test_search_and_serving_commands(spark, run, store, small_tables, tmp_path):
    run("index", store=store, data_files=4)
    totals, *page = map(
        json.loads,
        run(
            "search",
            store=store,
            sector="Fintech",
            city="",
            min_score=5,
            page=0,
            page_size=3,
        ),
    )
    assert (totals["page"], totals["page_size"], [lead["pos"] for lead in page]) == (
        1,
        3,
        [1, 2, 3],
    )
    assert (
        json.loads(*run("lookup", store=store, lead_id=page[0]["id"])) | {"pos": 1}
        == page[0]
    )
    assert {"list_name": "sectors", "value": "Fintech"}.items() <= json.loads(
        next(line for line in run("filters", store=store) if "Fintech" in line)
    ).items()

    (export_path,) = run(
        "export", store=store, output=tmp_path / "export", sector="Fintech", min_score=5
    )
    assert (
        spark.read.csv(export_path, header=True, multiLine=True, escape='"').count()
        == totals["total"]
    )
    stored_count = len(table_rows(small_tables, "stored_leads"))
    (dashboard_path,) = Path(
        *run("dashboard", store=store, output=tmp_path / "dashboard")
    ).glob("*.json")
    assert json.loads(dashboard_path.read_text())["total_startups"] == stored_count
    assert run("publish", store=store, url=LeadDatabase.embedded(spark).url) == [
        f"{stored_count} leads added to leads"
    ]


def test_invalid_input_returns_error_status(run, store, small_tables, tmp_path):
    run("lookup", status=1, store=store, lead_id="nobody")
    run("lookup-article", status=1, store=store, article_url="nowhere")
    run("search", status=1, store=tmp_path / "mistyped")
    run("clean", status=1, files=tmp_path / "mistyped", output=tmp_path / "out")
    run(
        "score",
        status=1,
        leads=table_path(small_tables, "cleaned_leads"),
        store=store,
        output=tmp_path,
        saved_model=True,
    )
    run(
        "stream-archive",
        status=1,
        files=tmp_path / "mistyped",
        store=store,
        checkpoint=tmp_path / "checkpoint",
    )
    run("query", status=1, name="nothing", tables=small_tables)


def test_maintenance_commands_and_json_folder_ingestion(spark, run, store, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "monday.json").write_text(
        json.dumps(
            [{"startup_name": "Acme", "article_url": "https://news.example/acme"}]
        )
    )
    (cleaned_path,) = run("clean", files=input_dir, output=tmp_path / "clean")
    assert spark.read.csv(cleaned_path, header=True).first().startup_name == "Acme"

    run("refresh-ages", store=store)
    run("rescore", store=store, run_date="2026-04-12")
    run(
        "stream-ingest",
        files=input_dir,
        json_folder=True,
        store=store,
        checkpoint=tmp_path / "checkpoint",
    )
    run("load-archive", files=input_dir, store=store)
    run("compact", store=store)
    (rebuilt_path,) = run("reprocess", store=store, output=tmp_path / "rebuilt")
    assert (
        spark.read.parquet(rebuilt_path)
        .filter("startup_name = 'Acme'")
        .first()
        .is_stored
    )


def test_import_audit_explain_and_alert_commands(
    spark, run, store, small_tables, tmp_path
):
    (snapshots_path,) = run(
        "scrape",
        pages=table_path(small_tables, "fetched_pages"),
        output=tmp_path / "raw",
    )
    (imported_path,) = run(
        "import-dumps", dumps=snapshots_path, output=tmp_path / "imported"
    )
    scraped_rows = (
        spark.read.json(snapshots_path).select("run_id", "pos", "article_url").collect()
    )
    assert_same_rows(
        spark.read.parquet(imported_path).select("run_id", "run_pos", "article_url"),
        scraped_rows,
    )

    cleaned_path = table_path(small_tables, "cleaned_leads")
    (scored_path,) = run(
        "score", leads=cleaned_path, store=store, output=tmp_path / "scored"
    )
    (audit_path,) = run("audit-csv", csv=scored_path, output=tmp_path / "audit")
    (explained_path,) = run(
        "explain", leads=scored_path, store=store, output=tmp_path / "explained"
    )
    id_count = sum(
        row.filled
        for row in spark.read.parquet(audit_path).filter("column_name = 'id'").collect()
    )
    assert (
        id_count
        == spark.read.parquet(explained_path).count()
        == spark.read.parquet(cleaned_path).count()
    )

    run("load-leads", lines=scored_path, store=store)
    (output,) = run(
        "alerts",
        requests=table_path(small_tables, "search_requests"),
        store=store,
        outbox=tmp_path / "out",
    )
    assert int(output.split()[0]) > 0


def test_load_stream_and_query_commands(spark, run, store, small_tables, tmp_path):
    lines, files, records, pages = (
        table_path(small_tables, name)
        for name in ("staged_leads", "raw_files", "raw_records", "fetched_pages")
    )
    run("load", lines=lines, files=files, store=store)
    last_run = json.loads(
        run("catch-up", records=records, store=store, through="2026-04-25")[-1]
    )
    assert last_run["table_rows"] == Store(spark, store).leads.read().count()

    run("stream-archive", files=files, store=store, checkpoint=tmp_path / "1")
    run(
        "stream-articles",
        pages=pages,
        store=store,
        output=tmp_path / "articles",
        checkpoint=tmp_path / "2",
    )
    assert not ingest.article_table(spark, tmp_path / "articles").read().isEmpty()
    run(
        "stream-monitor",
        kind="crawl-health",
        source=pages,
        output=tmp_path / "health",
        checkpoint=tmp_path / "3",
    )
    (result_path,) = run(
        "query",
        name="stream_crawl_health",
        tables=small_tables,
        output=tmp_path / "result",
    )
    assert_same_rows(
        monitors.CRAWL_HEALTH.table(spark, tmp_path / "health").read(),
        spark.read.parquet(result_path).collect(),
    )
    assert any(line.startswith("search_leads ") for line in run("list-queries"))
