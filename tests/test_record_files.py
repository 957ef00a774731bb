"""Tests that JSON and CSV files yield the same records at any split size. All data, valid or corrupt, is synthetic."""

import csv
import io
import json
import random
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id

from dealsift import schemas
from dealsift.operators import snapshots
from dealsift.plans import imports
from dealsift.queries.workspace import RUN_TIME
from dealsift.session import session_settings
from dealsift.sources import csv_files, json_files, record_files
from dealsift.sources.versions import QUARANTINE, ROWS, VersionedFolder
from tests.awkward_tables import MALFORMED_FILES
from tests.support import assert_same_rows, plan_of

EDGE_CASE_FRAGMENTS = [
    "}",
    "{",
    "]",
    "[",
    ",",
    '"',
    "\\",
    '\\"',
    "},{",
    '"},{"',
    "\n",
    "\r",
    " ",
    "é🚀",
    "a",
]
# (split bytes, block bytes) cases: whole files, splits that end mid-record, and the smallest possible blocks.
PARAMETRIZE_SPLIT_SIZES = pytest.mark.parametrize(
    "sizes", [(2**27, 2**18), (331, 40), (2**27, 1)], ids=["whole", "splits", "blocks"]
)


@contextmanager
def cut_into(spark, split_bytes, block_bytes):
    settings = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.maxPartitionNum": "8",
    }
    with session_settings(spark, settings), patch.object(
        record_files, "BLOCK_BYTES", block_bytes
    ):
        yield


def write_files(folder, contents):
    folder.mkdir(exist_ok=True)
    for name, content in contents.items():
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)


def generate_edge_case_text(rng):
    return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(7)))


def generate_edge_case_records(seed, count):
    rng = random.Random(seed)
    return [
        {
            "city": generate_edge_case_text(rng),
            generate_edge_case_text(rng) + "!": [{"n": n}, {}, []],
        }
        for n in range(count)
    ]


def serialize_json_layouts(values):
    lines = [json.dumps(value, ensure_ascii=False) for value in values]
    return {
        "one line.json": json.dumps(values, separators=(",", ":")),
        "indented.json": f"\n {json.dumps(values, indent=2, ensure_ascii=False)}\n",
        "lines.jsonl": "".join(f"{line}\n" for line in lines),
        "no last line feed.json": "\n".join(lines),
        "marked, with gaps.ndjson": "\N{BYTE ORDER MARK}\r\n" + "\r\n \r\n".join(lines),
    }


def read_elements_by_file(spark, folder):
    results = {}
    for row in json_files.read_elements(spark, folder).orderBy("pos").collect():
        if row.status == "ok":
            results.setdefault(row.file_name, []).append(
                (row.pos, json.loads(row.content))
            )
        else:
            assert row.file_name not in results and row.pos is row.content is None
            results[row.file_name] = row.status
    return results


@PARAMETRIZE_SPLIT_SIZES
def test_json_reader_parses_all_layouts_and_rejects_truncated_or_corrupt_files(
    spark, tmp_path, sizes
):
    values = [
        *generate_edge_case_records(1, 25),
        7,
        None,
        "},",
        [[1, 2], {}],
        *generate_edge_case_records(2, 25),
    ]
    valid_files = serialize_json_layouts(values)
    malformed_files = {
        f"cut {name}": text[: text.rindex("}")] for name, text in valid_files.items()
    }
    malformed_files |= {
        f"spoiled {name}": text.replace("24", "2 4", 1)
        for name, text in valid_files.items()
    }
    with cut_into(spark, *sizes):
        actual = read_elements_by_file(
            spark, write_files(tmp_path, valid_files | malformed_files)
        )
    assert actual == dict.fromkeys(
        valid_files, list(enumerate(values, 1))
    ) | dict.fromkeys(malformed_files, "malformed")


def reference_parse_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return "malformed" if text.strip() else "empty"
    return (
        (list(enumerate(value, 1)) or "no_records")
        if isinstance(value, list)
        else "not_array"
    )


def test_json_array_validation_matches_reference_parser(
    spark, as_on_a_cluster, tmp_path
):
    rng = random.Random(3)
    valid_json = json.dumps([{"a": 'x"},{\\'}, [1, {"b": []}], "]", {}])
    texts = [text for text in MALFORMED_FILES if text is not None] + [
        "[1}",
        "[1,] 2",
        "[1] {2]",
        "[,]",
        "]",
        "[1]\n[2]",
    ]
    texts += [valid_json[:end] for end in range(len(valid_json) + 1)]
    for _ in range(150):
        offset = rng.randrange(1, len(valid_json))
        texts.append(
            valid_json[:offset]
            + rng.choice(["", *EDGE_CASE_FRAGMENTS])
            + valid_json[offset + rng.randrange(2) :]
        )
    contents = {f"{number}.json": text for number, text in enumerate(texts)}
    with cut_into(spark, 2**27, 1):
        actual = read_elements_by_file(spark, write_files(tmp_path, contents))
    assert {contents[name]: result for name, result in actual.items()} == {
        text: reference_parse_json(text) for text in texts
    }


@pytest.mark.parametrize("name", ["one line.json", "lines.jsonl"])
def test_large_file_is_split_across_partitions_into_small_rows(spark, tmp_path, name):
    text = serialize_json_layouts(
        [{"article_url": f"u{number}", "city": "x" * 80} for number in range(40_000)]
    )[name]
    with cut_into(spark, len(text) // 8, record_files.BLOCK_BYTES):
        raw_df = json_files.read_snapshot_files(
            spark, write_files(tmp_path, {name: text})
        )
        partition_stats = (
            raw_df.groupBy(spark_partition_id())
            .agg(F.count("*"), F.max(length("content")))
            .collect()
        )
    assert (
        max(count for _, count, _ in partition_stats) < 15_000
        and max(max_length for *_, max_length in partition_stats) < 130
    )
    records_df = snapshots.extract_snapshot_records(snapshots.split_snapshots(raw_df))
    assert (
        records_df.filter("article_url = concat('u', pos - 1)").count()
        == records_df.count()
        == 40_000
    )


def test_oversized_record_is_rejected(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(record_files, "MAX_RECORD_BYTES", 500)
    records = [{"city": "Pune"}] * 100
    contents = {
        "wrapped.json": json.dumps({"records": records}),
        "plain.json": json.dumps(records),
    }
    with cut_into(spark, 2**27, 100):
        actual = read_elements_by_file(spark, write_files(tmp_path, contents))
    assert actual == {
        "wrapped.json": "record_too_large",
        "plain.json": list(enumerate(records, 1)),
    }


def test_dump_import_preserves_positions_and_quarantines_files_without_records(
    spark, tmp_path
):
    contents = {
        "dump.json": '[3, {"record_id": 9007199254740993, "city": "", "sector": 5.0}, {"city": " a\\n"}]',
        "scraped.json": '{"run_id":4,"pos":2,"written_at":"2026-04-25T18:30:00.000","city":"Pune"}\n',
        "empty.json": "",
        "no_records.json": "[1, null]",
        "not_array.json": '{\n  "error": "busy"\n}',
        "malformed.json": '{"city": "Pune"}\n{"city": "Ko',
    }
    output = VersionedFolder(spark, tmp_path / "output")
    version = imports.import_raw_dumps(
        write_files(tmp_path / "dumps", contents), output
    )
    expected = [
        ("dump.json", 2, 9007199254740993, None, None, "5.0", ""),
        ("dump.json", 3, *[None] * 4, " a\n"),
    ]
    actual_df = version.read(ROWS).select(
        "file_name", "pos", "record_id", "run_id", "run_pos", "sector", "city"
    )
    assert_same_rows(
        actual_df, [*expected, ("scraped.json", 1, None, 4, 2, None, "Pune")]
    )
    assert_same_rows(
        version.read(QUARANTINE),
        [(name, Path(name).stem) for name in list(contents)[2:]],
    )
    assert (
        imports.read_import_results(version)
        .filter("pos = 0 AND status <> 'ok'")
        .count()
        == 4
    )

    imports.import_raw_dumps(write_files(tmp_path / "nothing", {}), output)
    assert imports.read_import_results(output.latest()).isEmpty()


def reference_parse_csv(text):
    """Parse columns a, b and c with Python's csv module, returning the data rows or an error status."""
    *rows, last_row = filter(None, csv.reader(io.StringIO(f"{text}\nend", newline="")))
    if last_row != ["end"]:
        return "cut_off"
    return (
        "too_many_fields"
        if any(any(row[3:]) for row in rows)
        else [(*row, "", "")[:3] for row in rows[1:]]
    )


@PARAMETRIZE_SPLIT_SIZES
def test_csv_reader_matches_reference_parser(spark, tmp_path, sizes):
    rng, buffer = random.Random(4), io.StringIO()
    csv.writer(buffer).writerows(
        [generate_edge_case_text(rng) for _ in range(3)] for _ in range(100)
    )
    fragments = ['"', '"', '""', ",", "\n", "\n", "\r\n", "\r", "x", "\\", "é"]
    bodies = [
        buffer.getvalue(),
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(120)),
    ]
    contents = {f"{number}.csv": f"a,b,c\n{body}" for number, body in enumerate(bodies)}
    with cut_into(spark, *sizes):
        folder = csv_files.read_by_header(spark, write_files(tmp_path, contents), "abc")
    actual = {
        Path(path).name: [] if status == "ok" else status
        for path, status in folder.files.collect()
    }
    for row in folder.lines.orderBy("place").collect():
        actual[Path(row.file_path).name].append((row.a or "", row.b or "", row.c or ""))
    assert actual == {
        name: reference_parse_csv(text) for name, text in contents.items()
    }
    assert len(actual["0.csv"]) == 100 and "cut_off" in actual.values()


EXTERNAL_CSV_FILES = {
    "blank headers.csv": f"id{',' * 32}startup_name,city\na{',x' * 31},Acme,Pune\n",
    "very wide.csv": f"{'n,' * 5000}id,city\n{',' * 5000}b,\"\"\n",
    "inches.csv": 'id,startup_name\nc,Acme 5" screens\nd,"Bolt ""One"""\n',
    "cut.csv": 'id,startup_name\ne,5" fine\nf,"never closed\n',
}


def test_csv_import_handles_wide_headers_and_literal_quotes_and_quarantines_truncated_file(
    spark, tmp_path
):
    output = VersionedFolder(spark, tmp_path / "output")
    imported_df = imports.import_lead_csv(
        write_files(tmp_path / "inbox", EXTERNAL_CSV_FILES), output, RUN_TIME
    )
    expected = [
        ("a", "Acme", "Pune"),
        ("b", None, None),
        ("c", 'Acme 5" screens', None),
        ("d", 'Bolt "One"', None),
    ]
    assert_same_rows(imported_df.select("id", "startup_name", "city"), expected)
    ((path, reason),) = output.latest().read(QUARANTINE).collect()
    assert (Path(path).name, reason) == ("cut.csv", "cut_off")


def test_csv_audit_profiles_every_lead_column_in_every_file(spark, tmp_path):
    folder = write_files(
        tmp_path / "inbox", EXTERNAL_CSV_FILES | {"header.csv": "id\n", "void.csv": ""}
    )
    report = imports.audit_lead_csv(
        folder, VersionedFolder(spark, tmp_path / "output")
    ).collect()
    assert len(report) == 6 * len(schemas.LEAD_FIELDS)
    assert {
        Path(row.file_path).stem: row[2:]
        for row in report
        if row.column_name == "startup_name"
    } == {
        "blank%20headers": ("ok", 1, 1, 4, 4),
        "very%20wide": ("ok", 1, 0, 0, 0),
        "inches": ("ok", 2, 2, 25, 15),
        "cut": ("cut_off", 0, 0, 0, 0),
        "header": ("ok", 0, 0, 0, 0),
        "void": ("empty", 0, 0, 0, 0),
    }


def test_joins_above_broadcast_threshold_do_not_sort_file_contents(
    spark, as_on_a_cluster, tmp_path
):
    values = generate_edge_case_records(1, 20)
    with patch.object(record_files, "_cut", wraps=record_files._cut) as cut_spy:
        elements_df = json_files.read_elements(
            spark, write_files(tmp_path / "inbox", {"a.json": json.dumps(values)})
        )
    for plan in map(plan_of, (cut_spy.call_args.args[0], elements_df)):
        assert "Join" in plan and "Sort" not in plan
    assert [
        json.loads(row.content)
        for row in sorted(elements_df.select("pos", "content").collect())
    ] == values
