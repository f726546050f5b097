"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from starcast.sources.tables import create_local_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es ing tion ly".split(),
    "de": "en er ch ein ung sch ie ge be keit lich ü ö ä ß".split(),
    "nl": "en ij oo aa ge sch ui het lijk ver oe tje de ing heid".split(),
    "fr": "é è re le ou ai que eau ment oi eux ier ç ê aux".split(),
    "es": "ción ñ as os ue es ado que ar ra ci mente ll rr ez".split(),
    "zz": "ssa ää kk ll nen ta uu yö ki lä sti mm vä ko ja".split(),
}

# Column names that operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "key row ticket stratum label size count start end order pool ids piece length offset sequence_id score rank shard "
    "block virtual_slot slot fingerprint component component_id anchor a b first counts kept rule value n bucket "
    "n_words symbols secrets language quality held_out features machine side decoded _salt _metadata"
).split()


def generate_text(seed: int, n_words: int = 80, lang: str = "en") -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(f"{seed} {lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "two words",
    "12345 !!!",
    "\x00 nul, non\u00a0breaking, ΟΔΟΣ İstanbul e\u0301 \u0301 😀𝒳 中文 \u0958 <|endoftext|> <s>",
    "word" * 5_000,
    generate_text(0, 30_000),
]


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from texts or from ``(doc_id, text[, lang[, source]])`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return create_local_df(spark, full_rows, DOCUMENT_SCHEMA).coalesce(2)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with edge-case texts, nulls in every column, duplicate rows, and one ID shared by two texts."""
    return [
        *((doc_id, text, "en", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        *[(20, generate_text(20), "en", "web")] * 3,
        (21, generate_text(21), None, "web"),
        (21, generate_text(22, lang="fr"), "fr", None),
        (None, generate_text(23), "en", "web"),
        (None, None, None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal names, plus a map column and a column with a dot in its name."""
    extra_cols = {
        name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns(
        extra_cols | {"tags": create_map(lit("k"), lit(1)), "dotted.name": lit(1)}
    )
