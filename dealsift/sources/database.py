"""JDBC access to the copy of the lead table in the application's serving database."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, xxhash64

from dealsift import schemas
from dealsift.sources.scratch import materialize
from dealsift.sources.tables import conform_schema

SETTING_PREFIX = "spark.dealsift.jdbc."
# The table has an extra column, the hash of the id modulo SHARDS, used to partition JDBC reads evenly.
SHARD, SHARDS = "read_shard", 1024
MAX_ATTEMPTS = 3

# Dates and timestamps are transferred as strings, because JDBC would convert them using the JVM's time zone.
_SENT_AS_TEXT = {"date_published": "DATE", "scraped_at": "TIMESTAMP"}


@dataclass(frozen=True)
class LeadDatabase:
    """JDBC client for the lead table. ``options`` are Spark's JDBC options, such as ``user`` and ``password``.

    ``connections`` is the maximum number of parallel reads or writes. Only standard SQL is used.
    """

    url: str
    table: str = "leads"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4

    @classmethod
    def from_session(
        cls, spark: SparkSession, **overrides: str
    ) -> "LeadDatabase | None":
        """The database that the settings ``spark.dealsift.jdbc.url``, ``.table``, ``.user`` and so on name."""
        jdbc_settings = {
            key: value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTING_PREFIX)
        }
        options = {
            key.removeprefix(SETTING_PREFIX): value
            for key, value in jdbc_settings.items()
        } | overrides
        if "url" not in options:
            return None
        url = options.pop("url")
        table = options.pop("table", cls.table)
        return cls(
            url, table, options, int(options.pop("connections", cls.connections))
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> "LeadDatabase":
        """Create an in-memory Derby database. It is visible only to this process, so it requires local mode."""
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(f"jdbc:derby:memory:leads{uuid.uuid4().hex};create=true")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the published leads over parallel connections."""
        string_casts = {
            name: f'CAST("{name}" AS VARCHAR(40)) AS "{name}"' for name in _SENT_AS_TEXT
        }
        query = (
            f"(SELECT {self._column_list(string_casts)} FROM {self.table}) published"
        )
        df = spark.read.options(fetchsize=10_000).jdbc(
            self.url,
            query,
            SHARD,
            0,
            SHARDS,
            self.connections,
            properties=dict(self.options),
        )
        return conform_schema(df, schemas.LEAD)

    def publish(self, leads: DataFrame) -> int:
        """Create the table if needed, insert the leads whose id is new, and return the number inserted.

        Tasks write to a staging table, which a single INSERT then copies atomically. A task retried after
        its commit would write duplicate rows, so the staging row count is validated first.
        """
        spark = leads.sparkSession
        shard = pmod(xxhash64("id"), SHARDS).cast("int").alias(SHARD)
        df = leads.select(*schemas.LEAD_FIELDS, shard)
        self._write(df.limit(0), self.table)
        new_leads = df.join(self.read(spark).select("id"), "id", "left_anti")
        new_leads = materialize(
            new_leads.withColumns(
                {name: col(name).cast("string") for name in _SENT_AS_TEXT}
            )
        )
        expected_count = new_leads.count()
        if expected_count and not any(
            self._try_insert(new_leads, expected_count) for _ in range(MAX_ATTEMPTS)
        ):
            raise RuntimeError(
                f"Retried tasks kept writing leads twice; nothing was added to {self.table}."
            )
        return expected_count

    def _try_insert(self, df: DataFrame, expected_count: int) -> bool:
        staging_table = f"{self.table}_staging_{uuid.uuid4().hex[:12]}"
        casts = {
            name: f'CAST(CAST("{name}" AS VARCHAR(40)) AS {sql_type})'
            for name, sql_type in _SENT_AS_TEXT.items()
        }
        self._write(df.limit(0), staging_table)
        with self._statement(df.sparkSession) as statement:
            try:
                self._write(df.repartition(self.connections, SHARD), staging_table)
                result_set = statement.executeQuery(
                    f"SELECT COUNT(*) FROM {staging_table}"
                )
                count_matches = (
                    result_set.next() and result_set.getLong(1) == expected_count
                )
                if count_matches:
                    select_sql = (
                        f"SELECT {self._column_list(casts)} FROM {staging_table}"
                    )
                    statement.executeUpdate(
                        f"INSERT INTO {self.table} ({self._column_list({})}) {select_sql}"
                    )
                return count_matches
            finally:
                statement.executeUpdate(f"DROP TABLE {staging_table}")

    def _write(self, df: DataFrame, table: str) -> None:
        df.write.options(batchsize=5_000).jdbc(
            self.url, table, "append", dict(self.options)
        )

    @contextmanager
    def _statement(self, spark: SparkSession) -> Iterator:
        properties = spark._jvm.java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            with closing(connection.createStatement()) as statement:
                yield statement

    @staticmethod
    def _column_list(expressions: Mapping[str, str]) -> str:
        return ", ".join(
            expressions.get(name, f'"{name}"') for name in (*schemas.LEAD_FIELDS, SHARD)
        )
