"""Extracts announcement cards from fetched pages. Pages are parsed as they are read; HTML never goes through a join."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, when

from dealsift import rules, schemas
from dealsift.functions import markup
from dealsift.scaling.sizing import repartition_small_scan

PAGE_COLUMNS = ("fetch_id", "source", "base_url")
MAX_BATCH_CHARACTERS = 8_000_000

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)


def filter_served_pages(pages: DataFrame) -> DataFrame:
    """Keep the pages fetched with HTTP status 200."""
    return pages.filter(col("status") == rules.STATUS_OK)


def split_cards(
    pages: DataFrame,
    keep: Sequence[str] = PAGE_COLUMNS,
    articles_only: Column | bool = False,
    outer: bool = False,
) -> DataFrame:
    """Return one row per card: the page's ``keep`` columns, a 1-based ``card_pos``, and ``markup.CARD_COLUMNS``.

    Where ``articles_only`` is true, a page without article elements has no cards. With ``outer``, a page without cards
    yields one row with null card columns instead of being dropped. Also supports streaming DataFrames.
    """
    output_columns = [*keep, "card_pos", *markup.CARD_COLUMNS]
    null_card = [None] * (1 + len(markup.CARD_COLUMNS))

    def build_batch(input_batch: pa.RecordBatch, cards: list[tuple]) -> pa.RecordBatch:
        page_indices, positions, *texts = zip(*cards)
        page_arrays = (
            input_batch.select(list(keep)).take(pa.array(page_indices)).columns
        )
        card_arrays = [
            pa.array(positions, pa.int32()),
            *(pa.array(column, pa.string()) for column in texts),
        ]
        return pa.record_batch(page_arrays + card_arrays, names=output_columns)

    def extract_cards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cards, buffered_chars = [], 0
            for page_index, (html, is_articles_only) in enumerate(
                zip(batch["html"], batch["articles_only"])
            ):
                position = 0
                for position, card in enumerate(
                    markup.parse_cards(html.as_py(), is_articles_only.as_py()), 1
                ):
                    cards.append((page_index, position, *card))
                    buffered_chars += len(card[0])
                    # Nested cards repeat their text, so the output can be far larger than the input.
                    if buffered_chars > MAX_BATCH_CHARACTERS:
                        yield build_batch(batch, cards)
                        cards, buffered_chars = [], 0
                if outer and not position:
                    cards.append((page_index, *null_card))
            if cards:
                yield build_batch(batch, cards)

    utf8_html = make_valid_utf8("html").alias("html")
    parser_input = repartition_small_scan(pages, "fetch_id").select(
        *keep, utf8_html, lit(articles_only).alias("articles_only")
    )
    card_schema = schemas.combine(
        schemas.columns(card_pos=schemas.INT), schemas.texts(*markup.CARD_COLUMNS)
    )
    return parser_input.mapInArrow(
        extract_cards, schemas.combine(pages.select(*keep).schema, card_schema)
    )


def count_cards(pages: DataFrame) -> DataFrame:
    """Replace each page's ``html`` with its card count, ``records``, which is 0 unless the HTTP status is 200."""

    @arrow_udf("long")
    def card_count(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [
                len(markup.Page(html.as_py()).cards(articles_only=False))
                for html in bodies
            ],
            pa.int64(),
        )

    served_html = when(col("status") == rules.STATUS_OK, make_valid_utf8("html"))
    return (
        repartition_small_scan(pages, "fetch_id")
        .withColumn("records", card_count(served_html))
        .drop("html")
    )
