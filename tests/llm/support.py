"""Helpers for testing with small corpora. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

# Names that collide with the operators' intermediate and output columns, plus two that need quoting.
CLASHING_COLUMNS = (
    "row id check key data spans start range cell results _metadata a.b c`d".split()
)


def generate_text(seed, n_words):
    """Generate a line of random words. Texts from different seeds share no long substrings."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def documents(spark, rows):
    """Build a documents DataFrame from (doc_id, text[, source]) tuples or plain texts, whose index becomes the ID."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "source": pa.array(
            [row[2] if len(row) > 2 else None for row in rows], pa.string()
        ),
        "n_chars": pa.array(
            [None if row[1] is None else len(row[1]) for row in rows], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(columns))


def with_clashing_columns(docs, *extra_columns):
    names = [*CLASHING_COLUMNS, *extra_columns]
    return docs.selectExpr("*", *["'mine'"] * len(names)).toDF(*docs.columns, *names)


def assert_clashing_columns_survive(rows):
    assert rows and all(
        row[name] == "mine" for row in rows for name in CLASHING_COLUMNS
    )


def edge_case_rows():
    """Return rows with nulls, blank and very long texts, a duplicate row, a duplicate ID and min/max int64 IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\r\n"),
        (None, generate_text("no id", 60)),
        (None, None),
        (4, generate_text("repeated row", 60)),
        (4, generate_text("repeated row", 60)),
        (5, generate_text("repeated id", 60)),
        (5, generate_text("repeated id again", 60)),
        (6, "\n".join(generate_text(line, 12) for line in range(15_000))),
        (7, "Ünï\x00côdé İ ß ΟΔΟΣ 😀 x y"),
        (-(2**63), "one"),
        (2**63 - 1, "Two words"),
    ]


def records(df):
    return df.toArrow().to_pylist()


def stored(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(sql, data_dir):
    with duckdb.connect() as conn:
        for table_name in ("documents", "embeddings"):
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return conn.sql(sql).fetchall()


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def unordered(rows):
    return sorted(rows, key=repr)
