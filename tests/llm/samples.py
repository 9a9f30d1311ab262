"""Small test corpora. All text, credentials and toxic content in these tests are synthetic."""

from random import Random

from tests.samples import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"

SYLLABLES = "ka lo mi ren tu sa vel do pi na or es bu tri gan fe wy cho".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "a",
    "Two WORDS",
    "12 + 34 = ?!",
    "ÉCOLE Straße İstanbul ΟΔΟΣ e\u0301 \u0301x",
    "霧の中 🛸🛸 nul\x00byte\x1c\x85\u00a0\u2028end",
    "it's <|endoftext|> a<|startoftext|>b back\\slash ",
    "ab" * 3000,
]


def generate_text(seed, num_words, syllables=SYLLABLES):
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark, texts):
    return make_df(spark, list(enumerate(texts)), DOCUMENT_SCHEMA)


def make_edge_case_rows():
    """Return edge-case texts, a very long text, a duplicate row, an ID with two texts and a null ID."""
    duplicate_row = (50, generate_text("repeated", 40))
    extra_rows = [
        (40, generate_text("long", 150_000)),
        (60, generate_text(1, 30)),
        (60, generate_text(2, 30)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *extra_rows,
        duplicate_row,
        duplicate_row,
        (None, generate_text("no id", 30)),
    ]
