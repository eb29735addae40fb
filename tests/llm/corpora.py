"""Test corpus builders. All texts, URLs and credentials in this directory are synthetic."""

import random
import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests.builders import create_df, write_parquet

DOCUMENT_SCHEMA = (
    StructType()
    .add("doc_id", "long")
    .add("text", "string")
    .add("lang", "string")
    .add("source", "string")
)
DOCUMENT_SCHEMA.add("n_chars", "long")
LABEL_SCHEMA = StructType().add("doc_id", "long").add("quality", "integer")
PAGE_SCHEMA = (
    StructType().add("page_id", "long").add("url", "string").add("html", "string")
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "kept score size length offset content key row_key document words lines fingerprint bucket block shard epoch label "
    "host path rule verdict name target taken parts origin stratum held_out piece ids place rank n"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(
    seed: int, n_words: int, syllables: str = "ka lo mi ren tu sha ve dor an is"
) -> str:
    """Generate sentences of random words."""
    rng = random.Random(seed)
    random_words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 1, 1])[0]
        for word in random_words
    ).strip()


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or 0,
    }


def documents(
    spark: SparkSession, rows: list[dict] | dict[int, str | None]
) -> DataFrame:
    """Create a documents DataFrame from a list of rows or a mapping of id to text."""
    return create_df(
        spark,
        [document(*item) for item in rows.items()] if isinstance(rows, dict) else rows,
        DOCUMENT_SCHEMA,
    )


def make_edge_case_documents() -> list[dict]:
    """Build documents with unique ids, covering nulls, blanks, special characters, ties and a very long text."""
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "x",
        "12 34",
        "a b",
        "ab",
        "a\tb",
        "a\u00a0b",
        "a\0",
        "ÄB \U0001f3a7 K\u212a İ",
    ]
    texts += ["one\r\none\r\n\n\none\n \n ", "go " * 12, "1 2 3 4 5 6 0 1 2 3 4 5 6"]
    texts += ["<|endoftext|> #$% é ́"]
    texts += [
        prose(1, 40),
        prose(1, 40).replace(" ", "  "),
        prose(2, 300),
        prose(2, 300) + " end",
        "z" * 70_000,
    ]
    texts += [prose(3, 200_000), *[prose(seed, 10 * seed) for seed in range(4, 30)]]
    languages = ["en", "de", None]
    sources = ["web", "Web", "books", None, "\U0001f3a7", "\uff5e"]
    rows = [
        document(n - 3, text, languages[n % 3], sources[n // 2 % 6])
        for n, text in enumerate(texts)
    ]
    return [*rows, document(2**63 - 1, prose(4, 40)), {"doc_id": 99}]


def write_corpus(data_dir: Path, docs: list[dict], clashing: bool = False) -> str:
    """Write ``docs`` to ``data_dir`` with one label and one page per document, and return the directory path."""
    urls = [
        None,
        "",
        "no scheme",
        "HTTP://Shop.Example.ORG/es/1?x#y",
        "a://org",
        "https://freecasino.net/",
        "://",
    ]
    tables = {
        "documents": (DOCUMENT_SCHEMA, docs),
        "labels": (
            LABEL_SCHEMA,
            [{**row, "quality": [0, 1, 1, None][n % 4]} for n, row in enumerate(docs)],
        ),
        "pages": (
            PAGE_SCHEMA,
            [
                {"page_id": row["doc_id"], "url": urls[n % 7], "html": row.get("text")}
                for n, row in enumerate(docs)
            ],
        ),
    }
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES if clashing else (), "extra")
    for name, (schema, rows) in tables.items():
        schema = StructType(list(schema.fields))
        for column in extra_columns:
            schema.add(column, "string")
        write_parquet(
            data_dir / f"{name}.parquet", [row | extra_columns for row in rows], schema
        )
    return str(data_dir)
