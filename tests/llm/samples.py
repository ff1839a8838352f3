"""Small sample inputs for the text operators. All text is synthetic."""

from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": "th er on an re he in ed nd ing ly wh".split(),
    "de": "sch ein ung keit ch ü ä ß ge be ver zu".split(),
    "es": "ción ñ ll rr os as mente que ue ía do ja".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ще".split(),
}

CONFLICTING_COLUMNS = (
    "rank bucket draw row salt salts count digest bands node root document start length piece ids kept leaks score "
    "secrets toxicity lang_pred lang_score fingerprint n_blocks offset sequence_id"
).split()


def prose(seed: int, n_words: int, lang: str = "en") -> str:
    rng = Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


# Covers nulls in every column, empty, blank and very long texts, duplicate texts, and a duplicate row. The long text
# exceeds the slice size that tasks process, so the rows after it are read from a non-zero offset within a batch.
EDGE_CASE_ROWS = [
    (1, prose(1, 150), "en"),
    (2, None, "en"),
    (3, "", None),
    (4, " \t\n ", "de"),
    (5, prose(5, 180_000), "en"),
    (6, prose(6, 120, "de"), "de"),
    (7, prose(6, 120, "de"), None),
    (8, prose(8, 90, "ru"), "ru"),
    (8, prose(8, 90, "ru"), "ru"),
    (None, prose(9, 60, "es"), "es"),
    (-(2**63), "x", "en"),
    (2**63 - 1, "12 + 34 = 46\0 🙂", "en"),
]


def documents(spark, rows) -> DataFrame:
    """Create a single-partition DataFrame from (doc_id, text) or (doc_id, text, lang) rows."""
    rows = [(*row, None)[:3] for row in rows]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string"
    ).coalesce(1)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def collect_sorted_by_id(rows) -> list:
    """Return the rows sorted by ID, nulls first."""
    return sorted(rows, key=lambda row: (row[0] is not None, row[0]))
