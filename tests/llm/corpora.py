"""Small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = {codepoint: codepoint + 32 for codepoint in range(ord("A"), ord("Z") + 1)}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "anchor body bucket copies count digest draw draw_lot ids kept n owner pool repeats root row score "
    "signals size spans start target"
).split()

_SYLLABLES = ["ka", "lo", "mi", "ré", "su", "tan", "ver", "ñu", "schö", "pi"]
_FUNCTION_WORDS = ["the", "of", "and", "a", "in", "to"]


def split_words(text):
    return WORD_PATTERN.findall(text or "")


def split_lowercase_words(text):
    return split_words((text or "").translate(ASCII_LOWER))


def generate_text(seed, n_words):
    """Generate reproducible sentences of synthetic words."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        is_function_word = rng.random() < 0.3
        word = (
            rng.choice(_FUNCTION_WORDS)
            if is_function_word
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        starts_sentence = not words or "." in words[-1]
        words.append(
            (word.capitalize() if starts_sentence else word)
            + rng.choices([" ", ". ", ".\n"], [91, 7, 2])[0]
        )
    return "".join(words).rstrip(". \n") + "."


def replace_random_words(text, seed, n_edits):
    """Return the text with `n_edits` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_rows():
    """Return (id, text) pairs covering nulls, blanks, duplicate rows and ids, unusual whitespace and a long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r "),
        (4, "one"),
        (5, "no\u00a0break\u2003wide \x1c \x00 \ufeffmark 😀 É"),
        (6, generate_text(6, 80)),
        (6, generate_text(6, 80)),
        (7, generate_text(70, 60)),
        (7, generate_text(71, 60)),
        (None, generate_text(8, 70)),
        (None, None),
        (-9, "x" * 5_000),
        (10, "la " * 700),
        (2**62, generate_text(11, 30_000)),
    ]


def documents(spark, rows, partitions=3):
    """Create a DataFrame from (id, text[, source]) rows, with extra columns to expose name collisions."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "source": pa.array(
            [row[2] if len(row) > 2 else None for row in rows], pa.string()
        ),
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(
        partitions
    )


def read_sample_rows(data_dir, *columns):
    """Read the documents in `data_dir` as tuples of id, text and any additional columns."""
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text", *columns]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def collect_sorted_rows(df, *columns):
    """Collect the given columns as tuples in a deterministic order."""
    return sort_rows(row.values() for row in df.select(*columns).toArrow().to_pylist())
