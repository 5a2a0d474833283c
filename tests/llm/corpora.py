"""Small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

# The operators' internal and output column names, plus names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "key id _0 _salt count group block rank weight lines a.b c`d KEPT".split()
)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words, vocabulary=5000, line_words=12):
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "ghijklmnöü")
    words = [
        f"w{rng.randrange(vocabulary):x}".translate(digits_to_letters)
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, n_words, line_words)
    )


def make_near_duplicate(text, seed, n_edits):
    """Return ``text`` with ``n_edits`` words replaced by words that occur nowhere else."""
    rng = random.Random(seed)
    parts = re.split(r"(\s+)", text)
    for i in rng.sample(range(0, len(parts), 2), n_edits):
        parts[i] = f"edit{seed}at{i}"
    return "".join(parts)


def edge_case_texts():
    return [
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "one",
        "ONE",
        "Two joined words here\x85too\x1c",
        "Äpfel 😀 中文 é ▁sign \x00 <s> <|endoftext|> it's 3.14, #*$%&|<>",
        "same line\r\nsame line\r\n\n\n same line \nsame line\r\n",
        "a " * 90,
        "x" * 5000 + " " + "x" * 5000 + "y",
        generate_text("long", 30_000),
    ]


def edge_case_rows():
    """Return rows covering nulls in every column, exact duplicates, and two texts sharing an id."""
    rows = [
        (10 + i, text, [None, "", "b", "é"][i % 4])
        for i, text in enumerate(edge_case_texts())
    ]
    duplicate_row = (3, generate_text("twice", 80), "b")
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (-(1 << 63), generate_text("least", 70), "a"),
        ((1 << 63) - 1, generate_text("least", 70), "a"),
        (5, generate_text("one id", 60), "a"),
        (5, generate_text("two texts", 60), None),
        (None, generate_text("twice", 80), "b"),
        (None, None, None),
    ]


def make_document_rows(texts, sources=("a",)):
    return [
        (7 * i + 1, text, sources[i % len(sources)]) for i, text in enumerate(texts)
    ]


def sort_by_id(rows):
    return sorted(rows, key=lambda row: (row[0] is None, row[0]))


def table(spark, rows):
    """Create a DataFrame with the rows in random order across several partitions."""
    shuffled = random.Random(0).sample(rows, len(rows))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in shuffled], SCHEMA
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def collect_as_multiset(df, *columns):
    return as_multiset(
        tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()
    )


def as_multiset(rows):
    return sorted(map(tuple, rows), key=repr)


def find_component_roots(n_rows, is_linked):
    """Return the lowest row index in each row's connected component."""
    roots = list(range(n_rows))
    for b in range(n_rows):
        for a in range(b):
            if roots[a] != roots[b] and is_linked(a, b):
                low, high = sorted((roots[a], roots[b]))
                roots = [low if root == high else root for root in roots]
    return roots
