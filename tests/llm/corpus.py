"""Small synthetic corpora with edge cases and conflicting columns every operator must handle."""

from random import Random

from pyspark.sql.functions import lit

from ridelog.sources.tables import create_small_dataframe

COLUMNS = ["doc_id", "text", "lang", "source"]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    doc text_hash row size source_size target copies draw cut kept words n_words keep lines n_lines
    n_dropped blob path spans piece length ids offset sequence_id n_tokens score grade group a.b
""".split()

_COMMON_WORDS = "the of and to a in is it that for was on".split()
_SYLLABLES = "ba ce di fo gu ha ji ko lu ma ne pi ro su ta ve wi xo yu zé".split()


def generate_text(seed, n_words, per_line=12):
    """Generate synthetic text with one sentence per line and about one third stop words."""
    rng = Random(seed)

    def generate_word():
        if rng.random() < 1 / 3:
            return rng.choice(_COMMON_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(3, 4)))

    tokens = [generate_word() for _ in range(n_words)]
    lines = (
        " ".join(tokens[start : start + per_line])
        for start in range(0, n_words, per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def replace_words(text, seed, n_edits):
    """Return `text` with `n_edits` randomly chosen words replaced."""
    rng, tokens = Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def make_document_rows(texts, first=0, lang="en", source="web"):
    return [(doc_id, text, lang, source) for doc_id, text in enumerate(texts, first)]


EDGE_CASE_ROWS = [
    (None, generate_text("no id", 80), "en", "web"),
    (None, generate_text("no id either", 80), "en", "web"),
    (None, None, None, None),
    (-1, None, "en", "web"),
    (-2, "", "en", "web"),
    (-3, " \t\r\n\x0b\x0c\n", "", ""),
    (-4, generate_text("no labels", 90), None, None),
    *[(-5, generate_text("repeated row", 70), "en", "web")] * 3,
    (-6, generate_text("one id", 60), "en", "web"),
    (-6, generate_text("two texts", 60), "en", "web"),
    (-7, "Ünï cödé 😀 𐍈 漢字 \x00 <s> <|endoftext|> \u0085", "xx", "Ünï"),
    (2**62, generate_text("very long", 20_000), "en", "web"),
]


def documents(spark, rows):
    """Create a multi-partition documents DataFrame that includes all `CONFLICTING_COLUMNS`."""
    df = create_small_dataframe(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    return df.repartition(3).select(
        "*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    )


def whole_rows(frame):
    """Collect the document columns as tuples, asserting the conflicting columns are unchanged."""
    assert frame.columns == COLUMNS + CONFLICTING_COLUMNS
    rows = frame.collect()
    assert all(list(row[len(COLUMNS) :]) == CONFLICTING_COLUMNS for row in rows)
    return [tuple(row[: len(COLUMNS)]) for row in rows]


def words(text):
    return [word.decode() for word in (text or "").encode().split()]
