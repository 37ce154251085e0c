"""Small test corpora. All words, names, addresses and numbers in them are synthetic."""

import random

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "É é 😀 \x00 ß",
    "!!!",
    "x" * 200_000,
    "ab cd " * 30_000,
]

_SYLLABLES = "ka lo mi ne su ra ti vo be du fa go hi ju pe wa".split()


def random_words(count, seed):
    """Generate ``count`` random pseudo-words."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_text(count, seed):
    return " ".join(random_words(count, seed))


def make_docs_df(spark, rows):
    """Build a DataFrame from texts (given sequential ids) or ``(doc_id, text[, source])`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    records = [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    ).coalesce(3)


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
