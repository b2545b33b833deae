"""Synthetic text and edge-case documents with nulls, duplicates and conflicting column names."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for each synthetic test language.
SYLLABLES = {
    "north": "th er on an re he in ed nd ha at en es or".split(),
    "south": "la ci ón os as que do ra ez ga ue mi ta bo".split(),
    "east": "ка ли но ст ва ро ми да ть по ше гу".split(),
    "west": "kw yy zx pf vj uu xq wk jz fv".split(),
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "a.b block count counts distance fingerprint first group id kept label lang_pred leaks license"
    " lineage member node pool population positions rate row Score shard slot verdict weight x"
).split()


def generate_text(seed: object, num_words: int = 80, language: str = "north") -> str:
    rng = Random(str(seed))
    syllables = SYLLABLES[language]

    def generate_word(position):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        return (word.capitalize() if position % 9 == 0 else word) + "." * (
            position % 9 == 8
        )

    return " ".join(map(generate_word, range(num_words)))


EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "north", "a", 0),
    (3, " \t\r\n\x0b\x0c", "north", None, 6),
    (4, "12345 !!! 678", None, "a", 13),
    (5, generate_text("twin"), "north", "a", None),
    (5, generate_text("twin"), "north", "a", None),
    (6, generate_text("twin"), "north", "b", 1),
    (None, generate_text("nameless", language="south"), "south", "b", 1),
    (None, generate_text("another", language="south"), "south", "b", 1),
    (7, generate_text("long", 120_000), "north", "a", 1),
    (8, "x" * 70_000, "north", "a", 1),
    (9, "É\u00a0𝄞 ß İ\u2028漢字 \x00 <|endoftext|>", "south", "", 1),
    (-(2**63), "One", "north", "a", 3),
]


def documents(
    spark: SparkSession, texts: list[str | None], lang: str = "north"
) -> DataFrame:
    """Create a documents DataFrame from `texts`, with IDs starting at 0."""
    return create_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, lang, "web", None) for doc_id, text in enumerate(texts)],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values, sorted by the DataFrame's first column."""
    pairs = df.select(df.columns[0], name).collect()
    return [value for _, value in sorted(pairs, key=lambda pair: pair[0])]
