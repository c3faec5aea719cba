"""Small test corpora. All texts are synthetic, including the low-quality and malformed ones."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": ["th", "ing", "er", "ou", "wh", "ed", "ly", "st"],
    "bb": ["sch", "ung", "ei", "ß", "ü", "ver", "tz", "ach"],
    "cc": ["ов", "ка", "ни", "ть", "пр", "ст", "ой", "ый"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "no break or\x1fother\x85spaces",
    "nul\0inside \0 \0\0",
    "日本語のテキスト 🙂🙂 é İß",
    "line\nline\n\n \nline\r\nline",
    "123 #*$%&|<> 456",
    "it's <|endoftext|> they'll.  \n\n x,y. A.B",
    "x" * 3000,
    "ab " * 700,
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    *(
        "row",
        "doc",
        "variant",
        "start",
        "end",
        "label",
        "score",
        "kept",
        "ids",
        "n_words",
        "rank",
    ),
    *(
        "removed_spans",
        "rare",
        "tokens",
        "component",
        "place",
        "tile",
        "shard",
        "count",
        "a.b `c",
    ),
]


def tokenizer_file(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


def prose_words(chance, count, language="aa"):
    syllables = SYLLABLES[language]
    return [
        "".join(chance.choices(syllables, k=chance.randint(1, 4))) for _ in range(count)
    ]


def prose(chance, count, language="aa"):
    return " ".join(prose_words(chance, count, language))


def junk(chance, count):
    add_noise = chance.choice(
        [lambda w: f"{w.upper()}!!", lambda w: f"{w}###", lambda w: f"{w} |"]
    )
    return " ".join(map(add_noise, prose_words(chance, count)))


def labelled_texts(seed, count):
    """Generate ``(id, text, label)`` rows, a quarter of which are low quality."""
    rng = random.Random(seed)
    generators = [(junk, 0), (prose, 1), (prose, 1), (prose, 1)] * (count // 4)
    return [
        (doc_id, generate(rng, rng.randint(25, 150)), label)
        for doc_id, (generate, label) in enumerate(generators)
    ]


def numbered(texts):
    return list(enumerate(texts))


def documents(spark, rows, extra_col=None):
    """Build a three-partition DataFrame of ``doc_id``, ``text`` and an optional ``extra_col``."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    if extra_col:
        data_type = pa.string() if extra_col == "lang" else pa.int32()
        columns[extra_col] = pa.array([row[2] for row in rows], data_type)
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def with_clashing_columns(docs):
    names = [name for name in CONFLICTING_COLUMN_NAMES if name not in docs.columns]
    return docs.withColumns(dict.fromkeys(names, lit("theirs")))


def read_stored_rows(data_dir, table, *columns):
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return sorted(tuple(row.values()) for row in rows)


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
