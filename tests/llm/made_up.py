"""Test corpora. All texts, languages, sites and credentials are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "aa": "the ing and ter wha ous ight ble".split(),
    "bb": "sch ung über keit pfa zu ßen lich".split(),
    "cc": "eau oux ère çon qué ment oi aiè".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c ",
    "x",
    "Two words",
    "two  WORDS\n",
    "1234 5678 ... !!!",
    "nul\x00byte and\x1fseparator",
    "no\u00a0break\u00a0 \u2003 spaces\u2028 \u0085 here  \u3000 ",
    "ÀÉÎ İstanbul ΟΔΟΣ e\u0301 \u0301x straße é  è ",
    "日本語のテキスト。句点もある。",
    "🙂🙃 a🙂b 👩\u200d👩\u200d👧 𝔘",
    "it's we'll I'M  'd ' s <|endoftext|> <|startoftext|>",
    "a" * 20_000,
    "🙂a" * 3_000,
]

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
    "conversations": pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    ),
}


def generate_text(seed: int, n_words: int = 60, lang: str = "aa") -> str:
    rng = random.Random(f"{seed} {lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 3, 1])[0] for word in words
    ).strip()


def make_edge_case_documents() -> list[tuple]:
    """Return rows with edge-case, duplicate and very long texts, nulls in every column, a duplicate id and a duplicate row."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 40_000),
        *[generate_text(seed % 12) for seed in range(20)],
    ]
    rows = [
        (100 - n, t, "aa" if n % 5 else None, f"site{n % 13}" if n % 7 else None)
        for n, t in enumerate(texts)
    ]
    return [
        *rows,
        rows[-1],
        (rows[-2][0], generate_text(50), "aa", "site0"),
        (None, generate_text(51)),
        (None, generate_text(1)),
        (None, None),
    ]


def make_arrow_table(name: str, rows) -> pa.Table:
    """Build an Arrow table with the named schema, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def write_corpus(folder: Path, **tables) -> str:
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
