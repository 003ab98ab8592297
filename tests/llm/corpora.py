"""Small synthetic corpora for tests."""

import random
import re

import numpy as np
import pyarrow as pa

from tillflow.llm.tokenizing import TOKEN_ID_DTYPE

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = """
    row row_key name block lines removed failures kept n_words ids start length offset sequence_id
    size node spans masked n_removed payload original
""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "x",
    "  two  spaces \n\n and a tail  ",
    "It's l'été — naïve ÉCOLE Straße İstanbul ΟΔΟΣ",
    "no\xa0break  em　 wide\x85 next  line ́accent é",
    "日本語のテキスト 🎁🎉 \U0010ffff",
    "zero\x00byte \x00 and\x1c separators\x1f here",
    "<|endoftext|> <s> </s> <unk> <0x41> ▁mark▁ ▁▁",
    "windows;\r\nline );\r\n\r\nends",
    "a" * 3000,
    "1234567890 " * 30,
]


def generate_text(seed: int, num_words: int, per_line: int = 25) -> str:
    """Generate lines of synthetic words, with little n-gram overlap between seeds."""
    rng = random.Random(seed)
    syllables = "an ber co den el fa gi ho in jo ka lu mé ne or pa".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    lines = (
        " ".join(words[start : start + per_line])
        for start in range(0, num_words, per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Return ``text`` with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = rng.sample(
            ["the", "of", "and"], rng.randint(0, 1)
        )
    return " ".join(words)


def documents(spark, rows, num_partitions: int = 3):
    """Build a DataFrame from (doc_id, text[, source]) rows, adding ``CONFLICTING_COLUMNS``."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": (*source, None)[0],
            "n_chars": text and len(text) or None,
        }
        for doc_id, text, *source in rows
    ]
    table = pa.Table.from_pylist(records, SCHEMA)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(records), pa.string()))
    return spark.createDataFrame(table).repartition(num_partitions)


def make_edge_case_rows(long_doc_words: int = 30_000) -> list[tuple]:
    """Build edge-case, typical and very long rows, plus a duplicate row, reused ID and null ID."""
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 20 * seed) for seed in range(1, 20)),
        generate_text(0, long_doc_words),
    ]
    rows = [(7 * i - 50, text) for i, text in enumerate(texts)]
    return [
        *rows,
        rows[20],
        (rows[21][0], "another text with that id"),
        (None, "without an id"),
    ]


def words_in(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def unpack_token_ids(blob: bytes) -> list[int]:
    return np.frombuffer(blob, TOKEN_ID_DTYPE).tolist()
