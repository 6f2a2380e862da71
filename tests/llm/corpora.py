"""Small corpora shared across tests. All texts are synthetic."""

import random
import re

import pyarrow.parquet as pq

from tablevet.support.frames import create_local_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Extra columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """row doc version anchor spans cut id hash fingerprint role block score kept n_words
    tokens start toxic quality""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "One",
    "two WORDS",
    "Élan\xa0vital \u2003 ÉLAN 你好 😀😀 \x00 \x1c end\n\n",
    "same " * 300,
    "x" * 5000,
]


def split_words(text):
    return WORD_PATTERN.findall((text or "").translate(_LOWER))


def generate_text(seed, num_words, vocab_size=400):
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    syllables = "ba ke li mo nu ré sa to vi zö an er".split()
    vocab_rng = random.Random(0)
    vocabulary = [
        "".join(vocab_rng.choices(syllables, k=vocab_rng.randint(1, 4)))
        for _ in range(vocab_size)
    ]
    rng = random.Random(seed)
    words = rng.choices(
        vocabulary, [1 / (rank + 3) for rank in range(vocab_size)], k=num_words
    )
    sentences = (
        " ".join(words[i : i + 11]).capitalize() + "." for i in range(0, num_words, 11)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def make_edge_case_rows():
    """Return edge-case texts, a long document, and null or duplicate ids (same or different text)."""
    duplicate_text = generate_text(901, 120)
    return [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(900, 30_000)], 1000),
        (-5, duplicate_text),
        (-5, duplicate_text),
        (-5, generate_text(902, 120)),
        (None, generate_text(903, 120)),
        (None, duplicate_text),
        (None, None),
    ]


def make_tokenizer_edge_cases():
    """Return random strings mixing tokenizer special cases: contractions, digits and whitespace."""
    rng = random.Random(0)
    parts = [
        *"   \n\n\t\r\x0b\x1c\x85\xa0\u2003\u3000aZ7é\u0301ж你😀.-'",
        "'ll",
        "<|endoftext|>",
    ]
    return ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(500)]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int")


def create_corpus_df(spark, rows, clashing=False):
    """Create a corpus DataFrame with three partitions from (doc_id, text) rows."""
    records = ({"doc_id": doc_id, "text": text} for doc_id, text in rows)
    docs_df = create_local_df(spark, records, "doc_id bigint, text string").repartition(
        3
    )
    extra_columns = (
        [f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"]]
        if clashing
        else []
    )
    return docs_df.selectExpr("*", *extra_columns)


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def sort_rows(rows):
    """Return rows as tuples in a deterministic order for comparison."""
    return sorted(map(tuple, rows), key=repr)
