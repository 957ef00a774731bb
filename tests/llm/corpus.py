"""Small test corpora. All words and texts are synthetic."""

import random
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql.functions import lit

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi zo ñé".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row rest word label score held_out digest node group weight kept shard slot copies rate found _salt _slice"
).split()


def generate_text(seed, num_words):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def apply_random_edits(text, num_edits, seed):
    """Apply up to ``num_edits`` random word substitutions, deletions or insertions to the text."""
    rng, words = random.Random(seed), text.split()
    for i in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"edit{seed}x{i}"] * rng.choice(
            [0, 1, 1]
        )
    return " ".join(words)


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def alphanumeric_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def table(spark, rows, **column_types):
    columns = list(zip(*rows)) or [[]] * len(column_types)
    arrays = {
        name: pa.array(values, dtype)
        for (name, dtype), values in zip(column_types.items(), columns)
    }
    return spark.createDataFrame(pa.table(arrays)).coalesce(3)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit(f"own {name}") for name in (*CONFLICTING_COLUMN_NAMES, "a.b")}
    )


def make_documents_df(spark, rows):
    """Create a ``(doc_id, text)`` DataFrame with extra columns to expose column name collisions."""
    return with_conflicting_columns(
        table(spark, rows, doc_id=pa.int64(), text=pa.string())
    )


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), label=pa.int32())


def make_conversations_df(spark, rows):
    """Create a ``(conv_id, turn, role, text)`` DataFrame with extra columns to expose column name collisions."""
    df = table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )
    return with_conflicting_columns(df).withColumns(
        dict.fromkeys(["part", "depth", "size", "count"], lit("own"))
    )


def group_turns_by_conversation(rows):
    """Map each conversation id to its ``(role, text)`` pairs in turn order."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


def sort_by_repr(rows):
    return sorted(map(tuple, rows), key=repr)


LONG_TEXT = generate_text("long", 400_000)
EDGE_CASE_DOCUMENTS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n"),
    (-4, "!!! ???"),
    (-5, "ÉCOLE Straße 🚀 x\0y"),
    (-6, LONG_TEXT),
    (-7, "w" * 20_000),
    (-8, "Twice the same row"),
    (-8, "Twice the same row"),
    (-8, "and another text under its id"),
    (None, "a text without an id"),
    (None, None),
]
EDGE_CASE_TURNS = [
    (-1, None, None, None),
    (-2, 0, "user", ""),
    (-2, 1, "assistant", LONG_TEXT),
    (-3, 0, "user", "a tie, second"),
    (-3, 0, "user", "a tie, first"),
    (-3, 0, "assistant", "z"),
    (-3, None, "system", "no number"),
    (-4, 1, "assistant", "twice 🚀"),
    (-4, 1, "assistant", "twice 🚀"),
    (-5, 7, "", ""),
    (None, 0, "user", "without a conversation"),
]
