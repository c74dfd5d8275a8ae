"""Small test corpora. All text, junk, HTML pages and URLs in this module are synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from beatmart.operators.columns import literal_frame

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = """bucket content host ids keep kept key label length offset page piece row rows score
    signature text_hash words with.dot""".split()
SYLLABLES = {
    "en": "the ing ou sh ly wh ea nd".split(),
    "de": "sch ung ei tz ö ber ach en".split(),
    "fr": "eau oi è ment que ç ai ier".split(),
    "es": "ción ñ ado rr ue os ja que".split(),
}


def generate_text(seed: int, num_words: int = 80, lang: str = "en") -> str:
    """Generate deterministic text of synthetic words, twelve per line."""
    rng = random.Random(f"{seed} {lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(" ".join(words[i : i + 12]) + "." for i in range(0, num_words, 12))


def junk(seed: int) -> str:
    words = generate_text(seed).split()
    noisy_variants = [f"{word}$$$" for word in words], [
        word.upper() + "!!" for word in words
    ]
    return " ".join([*noisy_variants, words[:1] * 80][seed % 3])


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ONE",
    "12 345 !?",
    "É é İ ß \u212a\xa0\u2028\x1c\x85 \ufeff\0 e\u0301 \u0301 😀 漢字 it's I'LL <|endoftext|>  x \n y",
    "a b c d e " * 40,
    "x" * 50_000,
    generate_text(1, 60_000),
]


def make_edge_case_documents() -> list[tuple]:
    """Build documents with prose, junk, shared lines, nulls and duplicate texts, rows and IDs."""
    languages = list(SYLLABLES)
    rows = [
        (generate_text(n, lang=languages[n % 4]), languages[n % 4])
        for n in range(10, 90)
    ]
    rows += [(junk(n), "en") for n in range(24)]
    notice = "Ünter this Made-up notice all rights are reserved"
    lines = [
        notice,
        f" {notice}\r",
        notice.replace("M", "m"),
        notice.lower(),
        notice[:39],
    ]
    rows += [
        (f"{line}\n{generate_text(n)}\n{line}", None)
        for n, line in enumerate(lines * 3, start=100)
    ]
    rows += [rows[0]] * 3 + [
        (mutate_text(generate_text(200, 300), 1, n), "en") for n in range(4)
    ]
    rows += [(text, "en") for text in EDGE_CASE_TEXTS]
    documents = [(7 * index - 20, *row) for index, row in enumerate(rows)]
    return [
        *documents,
        documents[5],
        documents[105],
        (None, generate_text(300), "en"),
        (None, None, None),
    ]


def make_edge_case_labels() -> list[tuple]:
    labels = [
        (row[0], int(index < 80))
        for index, row in enumerate(make_edge_case_documents()[:104])
    ]
    return [*labels, labels[0], (None, 1), (labels[1][0], None), (10**12, 0)]


def make_edge_case_pages() -> list[tuple]:
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "x://COM",
        "http://a.com?/en/",
        "h://com/#x",
    ]
    urls += [
        "https://WWW.Example.com/en/1",
        "http://a.www.example.com/en/",
        "ftp://b.net/es",
    ]
    urls += [
        "http://example.com/en/?q=://net/es/",
        "http://notexample.com/en/",
        "http://É.net/fr/",
    ]
    urls += [
        "http://example.com/EN/",
        "http://a.com:80/",
        "http://a\n.net/es/\n",
        "h://.com//",
    ]
    htmls = [None, "", "<p>One &amp; two", "plain", "<![bad <", "<div>" * 5000 + "deep"]
    pages = [(page_id, url, htmls[page_id % 6]) for page_id, url in enumerate(urls)]
    return [
        *pages,
        pages[8],
        (None, "http://a.net/fr/" + "x/" * 20_000, "<p>a</p>" * 20_000),
    ]


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write each table to Parquet with CONFLICTING_COLUMNS added. Omitted tables are empty."""
    for name, fields in SCHEMAS.items():
        schema = pa.schema(
            {**fields, **dict.fromkeys(CONFLICTING_COLUMNS, pa.string())}
        )
        rows = [
            dict(zip(schema.names, (*row, *CONFLICTING_COLUMNS)))
            for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(SCHEMAS[table_name])
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def read_texts(data_dir: str) -> list[tuple[int | None, str]]:
    return [
        (doc_id, text or "") for doc_id, text, _ in read_rows(data_dir, "documents")
    ]


def make_documents_df(
    spark: SparkSession, texts: Sequence[str | None], first: int = 0
) -> DataFrame:
    rows = list(enumerate(texts, start=first))
    return literal_frame(spark, rows, "doc_id long, text string").repartition(2)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name, fields in SCHEMAS.items():
            view_sql = f"SELECT {', '.join(fields)} FROM '{data_dir}/{name}.parquet'"
            connection.execute(f"CREATE VIEW {name} AS {view_sql}")
        return connection.sql(statement).to_arrow_table()
