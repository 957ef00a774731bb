"""Explicit schemas for every table the library reads or stores. Schemas are never inferred."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TEXT_ARRAY = ArrayType(TEXT)
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def texts(*names: str) -> StructType:
    """Build a schema of string columns."""
    return columns(**dict.fromkeys(names, TEXT))


def combine(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas."""
    return StructType([field for schema in schemas for field in schema])


RAW_FIELDS = (
    "startup_name",
    "funding_amount",
    "funding_round",
    "sector",
    "investor_names",
    "city",
    "date_published",
    "article_url",
    "source",
)
RAW_RECORD = texts(*RAW_FIELDS)

LEAD = columns(
    id=TEXT,
    startup_name=TEXT,
    funding_amount_raw=TEXT,
    funding_amount_usd_mn=DOUBLE,
    funding_round=TEXT,
    sector=TEXT,
    investor_names=TEXT,
    city=TEXT,
    date_published=DATE,
    days_since_funding=INT,
    date_was_estimated=BOOLEAN,
    article_url=TEXT,
    source=TEXT,
    lead_score=INT,
    lead_priority=TEXT,
    scraped_at=TIMESTAMP,
)
LEAD_FIELDS = tuple(LEAD.names)

EXPORTED_LEAD = texts(
    "startup_name",
    "sector",
    "funding_round",
    "funding_amount_usd_mn",
    "investor_names",
    "city",
    "date_published",
    "lead_score",
    "lead_priority",
    "article_url",
)

NEWS_SITES = texts("source", "base_url", "fallback_source")
FETCHED_PAGES = columns(
    fetch_id=LONG,
    run_id=LONG,
    crawl_role=TEXT,
    source=TEXT,
    base_url=TEXT,
    page_no=INT,
    status=INT,
    fetched_at=TIMESTAMP,
    html=TEXT,
)
RAW_RECORDS = combine(
    columns(record_id=LONG, batch_id=LONG, scraped_at=TIMESTAMP), RAW_RECORD
)
RAW_FILES = columns(file_id=LONG, written_at=TIMESTAMP, content=TEXT)
RAW_ARCHIVE = columns(article_url=TEXT, doc=TEXT, loaded_at=TIMESTAMP)
STAGED_LEADS = combine(columns(line_id=LONG, load_id=LONG), texts(*LEAD_FIELDS))
SEARCH_REQUESTS = combine(
    columns(request_id=LONG, requested_at=TIMESTAMP),
    texts("route", "lead_id", "sector", "funding_round", "city", "lead_priority"),
    texts("min_score", "page", "page_size"),
)

# A record's position within its crawl run or snapshot file. Deduplication keeps the earliest position.
RUN_POSITION = columns(run_id=LONG, pos=INT)
FILE_POSITION = columns(file_id=LONG, pos=INT)
RUN_RECORD = combine(RUN_POSITION, RAW_RECORD)
RUN_LEAD = combine(RUN_POSITION, LEAD)
FILE_LEAD = combine(FILE_POSITION, LEAD)

# The archive tracks the source record of each field, so a late-arriving file cannot overwrite newer values.
FIELD_ORIGIN = columns(written_at=TIMESTAMP, file_name=TEXT, file_id=LONG, pos=INT)
ARCHIVE = combine(RAW_ARCHIVE, columns(origins=MapType(TEXT, FIELD_ORIGIN)))

# A run fully processed by a refresh: the digest of its pages, its snapshot version and its record counts.
RUN_COUNTS = ("records", "cleaned", "rejected", "inserted", "skipped")
FINISHED_RUN = columns(
    run_id=LONG, digest=TEXT, snapshot=INT, **dict.fromkeys(RUN_COUNTS, LONG)
)

INPUT_TABLES = {
    "news_sites": NEWS_SITES,
    "fetched_pages": FETCHED_PAGES,
    "raw_records": RAW_RECORDS,
    "raw_files": RAW_FILES,
    "raw_archive": RAW_ARCHIVE,
    "stored_leads": LEAD,
    "cleaned_leads": LEAD,
    "staged_leads": STAGED_LEADS,
    "search_requests": SEARCH_REQUESTS,
    "imported_leads": LEAD,
    "retold_records": RAW_RECORDS,
}
