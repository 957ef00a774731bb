"""CLI command handlers. Each opens the given paths, runs one job and prints its output location."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json

from dealsift import rules, schemas
from dealsift.operators.crawls import ALL_ROLES, BROWSER, SITE_ROLES
from dealsift.operators.dashboard import get_filter_options
from dealsift.operators.search import Filters, Page, get_leads_page, summarize_page
from dealsift.plans import catch_up as daily_loads
from dealsift.plans import clean as cleaning
from dealsift.plans import imports, maintain, serve
from dealsift.plans import index as indexing
from dealsift.plans import load as loading
from dealsift.plans import refresh as refreshing
from dealsift.plans import score as scoring
from dealsift.plans import scrape as scraping
from dealsift.plans.outbox import Outbox
from dealsift.queries.catalog import all_queries
from dealsift.sources import inputs
from dealsift.sources.database import LeadDatabase
from dealsift.sources.lead_table import LeadTable
from dealsift.sources.stores import Store
from dealsift.sources.tables import stream_parquet
from dealsift.sources.versions import REPORT, ROWS, VersionedFolder
from dealsift.streaming import ingest, monitors
from dealsift.streaming.arrivals import FileSource, ParquetSource, SnapshotSource

CRAWLS = {"all": ALL_ROLES, "sites": SITE_ROLES, "browser": (BROWSER,)}
MONITORS = {
    "announcements": monitors.ANNOUNCEMENTS,
    "dashboard-totals": monitors.DASHBOARD_TOTALS,
    "crawl-health": monitors.CRAWL_HEALTH,
}


def init(
    spark: SparkSession,
    store: str,
    initial_leads: str | None = None,
    initial_archive: str | None = None,
) -> None:
    """Initialize a store from existing leads and an existing archive. Otherwise, a store starts empty."""
    print(Store(spark, store, initial_leads, initial_archive).root)


def refresh(
    spark: SparkSession,
    pages: str,
    store: str,
    run_time: datetime | None = None,
    trust_file_times: bool = False,
) -> None:
    """Process new and changed runs in the fetch log: extract, clean, train, score, insert leads and archive."""
    pages_df = inputs.fetched_pages(spark, pages, stamped=trust_file_times)
    runs_df = refreshing.refresh_runs(
        pages_df, Store(spark, store), run_time or _current_time()
    ).read(REPORT)
    totals = [F.sum(name).alias(name) for name in schemas.RUN_COUNTS]
    _print_json(
        runs_df.groupBy("state").agg(count("*").alias("runs"), *totals).orderBy("state")
    )


def scrape(
    spark: SparkSession,
    pages: str,
    output: str,
    run_time: datetime | None = None,
    crawls: str = "all",
    legacy: bool = False,
) -> None:
    """Convert each crawl run's fetched pages to a raw JSON snapshot, readable by any command that accepts --files."""
    pages_df = inputs.fetched_pages(spark, pages)
    folder = VersionedFolder(spark, output)
    version = scraping.write_snapshots(
        pages_df, folder, run_time or _current_time(), CRAWLS[crawls], legacy=legacy
    )
    print(version.path(scraping.RECORDS))


def archive_crawls(
    spark: SparkSession, pages: str, store: str, run_time: datetime | None = None
) -> None:
    """Scrape each crawl run and upsert its snapshot into the archive, without cleaning or scoring."""
    pages_df = inputs.fetched_pages(spark, pages)
    print(
        refreshing.archive_crawls(
            pages_df, Store(spark, store), run_time or _current_time()
        ).folder
    )


def clean(spark: SparkSession, files: str, output: str, legacy: bool = False) -> None:
    """Validate, clean and deduplicate JSON snapshot files, and write the result as CSV."""
    version = cleaning.clean_snapshots_to_csv(
        inputs.read_snapshot_files(spark, files), VersionedFolder(spark, output), legacy
    )
    print(version.path(cleaning.LEADS))


def clean_scraped(
    spark: SparkSession,
    snapshots: str,
    output: str,
    run_time: datetime | None = None,
    legacy: bool = False,
) -> None:
    """Clean and deduplicate the latest output of the scrape command, and write the result as CSV."""
    records = scraping.read_snapshots(VersionedFolder(spark, snapshots).latest())
    version = cleaning.clean_runs_to_csv(
        records, VersionedFolder(spark, output), run_time or _current_time(), legacy
    )
    print(version.path(cleaning.LEADS))


def score(
    spark: SparkSession, leads: str, store: str, output: str, saved_model: bool = False
) -> None:
    """Train and save the random forest model, then score cleaned leads and write them as CSV."""
    data_store = Store(spark, store)
    leads_df = inputs.read_typed_leads(
        spark, leads, _current_time(), data_store.reports
    )
    models = data_store.models
    version = scoring.score_to_csv(
        leads_df, models, VersionedFolder(spark, output), train=not saved_model
    )
    print(version.path(scoring.LEADS))


def score_by_day(spark: SparkSession, leads: str, output: str) -> None:
    """Score each day's cleaned leads with a separately trained model."""
    leads_df = inputs.read_typed_leads(
        spark, leads, _current_time(), VersionedFolder(spark, f"{output}/reports")
    )
    print(scoring.retrain_per_batch(leads_df, output).root)


def explain(spark: SparkSession, leads: str, store: str, output: str) -> None:
    """Report how amount, age, sector and stage contribute to each lead's score under the store's latest model."""
    data_store = Store(spark, store)
    folder = VersionedFolder(spark, output)
    scoring.write_explanations(
        inputs.read_typed_leads(spark, leads, _current_time(), data_store.reports),
        data_store.models,
        folder,
    )
    print(folder.latest().path(ROWS))


def import_dumps(spark: SparkSession, dumps: str, output: str) -> None:
    """Import JSON arrays and JSON Lines of any size into one table of raw records."""
    print(imports.import_raw_dumps(dumps, VersionedFolder(spark, output)).path(ROWS))


def audit_csv(spark: SparkSession, csv: str, output: str) -> None:
    """Report which lead CSV files can be loaded, and profile the completeness and value length of each lead column."""
    folder = VersionedFolder(spark, output)
    imports.audit_lead_csv(csv, folder)
    print(folder.latest().path(REPORT))


def import_csv(
    spark: SparkSession, csv: str, output: str, run_time: datetime | None = None
) -> None:
    """Import lead CSV files with differing headers into one typed table."""
    folder = VersionedFolder(spark, output)
    imports.import_lead_csv(csv, folder, run_time or _current_time())
    print(folder.latest().path(ROWS))


def load_leads(
    spark: SparkSession, lines: str, store: str, run_time: datetime | None = None
) -> None:
    """Validate scored rows and append the new leads. Each load is atomic."""
    data_store = Store(spark, store)
    staged_df = inputs.read_staged_lines(spark, lines, data_store.reports)
    print(
        loading.load_lead_table(
            staged_df, data_store.leads, run_time or _current_time()
        ).folder
    )


def load_archive(
    spark: SparkSession, files: str, store: str, run_time: datetime | None = None
) -> None:
    """Upsert JSON snapshot files into the archive, merging field by field."""
    archive = Store(spark, store).archive
    print(
        loading.upsert_raw_archive(
            inputs.read_snapshot_files(spark, files),
            archive,
            run_time or _current_time(),
        ).folder
    )


def load(
    spark: SparkSession,
    lines: str,
    files: str,
    store: str,
    run_time: datetime | None = None,
) -> None:
    """Load the lead table and then the archive, and report the outcome of each load and file."""
    data_store = Store(spark, store)
    staged_df = inputs.read_staged_lines(spark, lines, data_store.reports)
    snapshots_df = inputs.read_snapshot_files(spark, files)
    loading.load_both_stores(
        staged_df, snapshots_df, data_store, run_time or _current_time()
    )
    print(data_store.reports.latest().folder)


def catch_up(
    spark: SparkSession, records: str, store: str, through: date | None = None
) -> None:
    """Backfill the lead table by cleaning and loading pending raw records, day by day."""
    through = through or date.today() - timedelta(days=1)
    runs_df = daily_loads.backfill(
        inputs.raw_records(spark, records), Store(spark, store).leads, through
    )
    _print_json(runs_df.orderBy("run_date"))


def alerts(spark: SparkSession, requests: str, store: str, outbox: str) -> None:
    """Save new searches, and write their daily alerts for newly inserted High-priority leads to an outbox."""
    alerts_df = Outbox(outbox, _open_lead_table(spark, store)).update(
        inputs.search_requests(spark, requests)
    )
    print(f"{alerts_df.count()} alerts in {outbox}")


def search(
    spark: SparkSession,
    store: str,
    sector: str | None = None,
    funding_round: str | None = None,
    city: str | None = None,
    lead_priority: str | None = None,
    min_score: int | None = None,
    page: int = 1,
    page_size: int = rules.DEFAULT_PAGE_SIZE,
) -> None:
    """Search leads and print the pagination summary, followed by the requested page of results."""
    search_filters = Filters(sector, funding_round, city, lead_priority, min_score)
    matches_df = indexing.matching_leads(_open_lead_table(spark, store), search_filters)
    _print_json(summarize_page(matches_df, Page(page, page_size)))
    _print_json(get_leads_page(matches_df, Page(page, page_size)))


def lookup(spark: SparkSession, store: str, lead_id: str) -> None:
    """Print the lead with the given id."""
    if not _print_json(
        indexing.lookup_leads(_open_lead_table(spark, store), "id", lead_id)
    ):
        raise LookupError(f"No lead has the id {lead_id!r}.")


def lookup_article(spark: SparkSession, store: str, article_url: str) -> None:
    """Print the lead with the given article URL."""
    if not _print_json(
        indexing.lookup_leads(
            _open_lead_table(spark, store), "article_url", article_url
        )
    ):
        raise LookupError(f"No lead has the URL {article_url!r}.")


def filters(spark: SparkSession, store: str) -> None:
    """Print the available search filter values."""
    _print_json(get_filter_options(_leads(spark, store)).orderBy("list_name", "pos"))


def dashboard(spark: SparkSession, store: str, output: str) -> None:
    """Write all dashboard metrics as one JSON document."""
    folder = VersionedFolder(spark, output)
    serve.publish_dashboard(_leads(spark, store), folder)
    print(folder.latest().path(serve.DOCUMENT))


def export(
    spark: SparkSession,
    store: str,
    output: str,
    sector: str | None = None,
    funding_round: str | None = None,
    city: str | None = None,
    lead_priority: str | None = None,
    min_score: int | None = None,
    run_date: date | None = None,
) -> None:
    """Export the matching leads as date-stamped CSV with all fields quoted."""
    search_filters = Filters(sector, funding_round, city, lead_priority, min_score)
    matches_df = indexing.matching_leads(_open_lead_table(spark, store), search_filters)
    folder = VersionedFolder(spark, output)
    run_date = run_date or date.today()
    serve.export_leads(matches_df, folder, run_date)
    print(folder.latest().path(serve.export_name(run_date)))


def publish(
    spark: SparkSession, store: str, url: str, table: str = LeadDatabase.table
) -> None:
    """Insert leads into a relational database table, skipping those already present."""
    inserted_count = LeadDatabase.from_session(spark, url=url, table=table).publish(
        _leads(spark, store)
    )
    print(f"{inserted_count} leads added to {table}")


def refresh_ages(spark: SparkSession, store: str, run_date: date | None = None) -> None:
    """Recompute the ages of all stored leads."""
    lead_table = Store(spark, store).leads
    maintain.refresh_ages(lead_table, run_date or date.today())
    print(lead_table.latest().folder)


def rescore(spark: SparkSession, store: str, run_date: date | None = None) -> None:
    """Recompute lead ages, retrain on all stored leads and replace their scores."""
    data_store = Store(spark, store)
    maintain.rescore(data_store.leads, data_store.models, run_date or date.today())
    print(data_store.leads.latest().folder)


def reprocess(spark: SparkSession, store: str, output: str) -> None:
    """Rebuild clean leads from the archive using the current rules, and write them to a separate table."""
    data_store = Store(spark, store)
    folder = VersionedFolder(spark, output)
    maintain.reprocess_archive(
        data_store.archive.read(), data_store.leads.read(), folder
    )
    print(folder.latest().path(ROWS))


def consolidate(spark: SparkSession, records: str, sites: str, output: str) -> None:
    """Merge all edits and reprints of each announcement into one record."""
    folder = VersionedFolder(spark, output)
    maintain.consolidate(
        inputs.raw_records(spark, records), inputs.news_sites(spark, sites), folder
    )
    print(folder.latest().path(ROWS))


def index(spark: SparkSession, store: str, data_files: int | None = None) -> None:
    """Rewrite the lead table as sorted, indexed files to enable data skipping in searches, lookups and loads."""
    lead_table = _open_lead_table(spark, store)
    print(indexing.index_leads(lead_table, data_files).path(ROWS))
    lead_table.index_keys()


def compact(spark: SparkSession, store: str) -> None:
    """Compact the lead table and the archive into one version each, and index the lead table."""
    data_store = Store(spark, store)
    print(indexing.index_leads(data_store.leads).path(ROWS))
    data_store.leads.index_keys()
    data_store.archive.compact()
    print(data_store.archive.latest().path(ROWS))


def stream_ingest(
    spark: SparkSession,
    files: str,
    store: str,
    checkpoint: str,
    json_folder: bool = False,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Clean, score and load snapshot files as they arrive."""
    source = _create_snapshot_source(spark, files, json_folder, files_per_batch)
    ingest.ingest_leads(
        source, Store(spark, store), checkpoint, interval
    ).awaitTermination()


def stream_archive(
    spark: SparkSession,
    files: str,
    store: str,
    checkpoint: str,
    json_folder: bool = False,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Upsert snapshot files into the archive as they arrive. Files may arrive out of order."""
    source = _create_snapshot_source(spark, files, json_folder, files_per_batch)
    ingest.upsert_archive(
        source, Store(spark, store).archive, checkpoint, interval
    ).awaitTermination()


def stream_articles(
    spark: SparkSession,
    pages: str,
    store: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Emit deduplicated articles from incoming pages, excluding those already in the lead table."""
    source = ParquetSource(spark, pages, schemas.FETCHED_PAGES, files_per_batch)
    lead_table = Store(spark, store).leads
    article_table = ingest.article_table(spark, output)
    ingest.append_new_articles(
        source, lead_table, article_table, checkpoint, interval
    ).awaitTermination()


def stream_monitor(
    spark: SparkSession,
    kind: str,
    source: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Incrementally update a table of announcements, dashboard totals or crawl health."""
    monitor = MONITORS[kind]
    stream_df = stream_parquet(spark, source, monitor.input_schema, files_per_batch)
    monitor.start(
        stream_df, monitor.table(spark, output), checkpoint, interval
    ).awaitTermination()


def query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> None:
    """Run a predefined query on a folder of tables, and show the first rows or write the full result."""
    queries = all_queries()
    if name not in queries:
        raise LookupError(f"There is no query {name!r}; see list-queries.")
    result_df = queries[name](spark, tables)
    if output is None:
        result_df.show()
    else:
        with VersionedFolder(spark, output).commit(name) as version:
            version.write(ROWS, result_df)
        print(version.path(ROWS))


def list_queries(spark: SparkSession) -> None:
    """List the predefined queries."""
    for name, query_fn in all_queries().items():
        print(f"{name:32}{query_fn.__doc__.splitlines()[0]}")


def _current_time() -> datetime:
    return datetime.now().replace(microsecond=0)


def _open_lead_table(spark: SparkSession, store: str) -> LeadTable:
    """Open an existing lead table. A mistyped store path raises an error instead of returning an empty table."""
    table = Store(spark, store).leads
    table.latest()
    return table


def _leads(spark: SparkSession, store: str) -> DataFrame:
    return _open_lead_table(spark, store).read()


def _create_snapshot_source(
    spark: SparkSession, path: str, json_folder: bool, files_per_batch: int | None
) -> FileSource:
    if json_folder:
        return SnapshotSource(spark, path, files_per_batch)
    return ParquetSource(spark, path, schemas.RAW_FILES, files_per_batch)


def _print_json(df: DataFrame) -> int:
    """Print a small DataFrame as JSON Lines and return its row count."""
    json_df = df.select(to_json(struct("*"), {"ignoreNullFields": "false"}))
    row_count = 0
    for (line,) in json_df.toLocalIterator():
        print(line)
        row_count += 1
    return row_count


COMMANDS = (
    init,
    refresh,
    scrape,
    archive_crawls,
    clean,
    clean_scraped,
    score,
    score_by_day,
    explain,
    import_dumps,
    audit_csv,
    import_csv,
    load_leads,
    load_archive,
    load,
    catch_up,
    alerts,
    search,
    lookup,
    lookup_article,
    filters,
    dashboard,
    export,
    publish,
    refresh_ages,
    rescore,
    reprocess,
    consolidate,
    index,
    compact,
    stream_ingest,
    stream_archive,
    stream_articles,
    stream_monitor,
    query,
    list_queries,
)
