"""Small test corpora. All texts, addresses and numbers in these tests are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
LABELS = pa.schema({"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()})
# Column names the operators use internally, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "doc key count first found score kept size shard slot ids component group words lines "
    "start length term place move entry file row distance _metadata gain language tree digest "
    "position number copy item value rank"
).split()


def generate_text(seed, n_words, vocab_size=5000):
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocab_size) for _ in range(n_words))
    return " ".join(
        "".join("aeioulnrst"[int(digit)] for digit in str(n)) for n in word_ids
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents_table(rows):
    """Build an Arrow table from (doc_id, text[, lang, source]) rows, plus conflicting columns."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in rows], DOCUMENTS
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return table


def make_documents_df(spark, rows):
    return spark.createDataFrame(make_documents_table(rows))


def write_source(folder, rows, labels=()):
    pq.write_table(make_documents_table(rows), folder / "documents.parquet")
    labels = [dict(zip(LABELS.names, row)) for row in labels]
    pq.write_table(pa.Table.from_pylist(labels, LABELS), folder / "labels.parquet")
    return str(folder)


def read_texts(source):
    table = pq.read_table(f"{source}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "It's a  b\u00a0  c\u3000 \n\nd,e.f... we'll 'RE 12,5",
    "ΟΔΟΣ İstanbul e\u0301 \u0301 ß ﬁ 😀👩‍👩‍👧 ยืนยัน 中文 \x00 \x1c\x85 \ufeff",
    "a <|endoftext|>b  <|startoftext|> <|ENDOFTEXT|> </w> <|endoftext",
    "a" * 20_000,
    generate_text("long", 30_000),
]
# Also covers a null id, an exact duplicate row, and one id with two different texts.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id"),
    (50, "twice"),
    (50, "twice"),
    (3, "other"),
]


def generate_permuted_pairs(seed, n_pairs):
    """Return random permutations of 30 words, then a copy of each with its first two swapped."""
    rng = random.Random(seed)
    words = [f"{seed}w{n}" for n in range(30)]
    permutations = [rng.sample(words, len(words)) for _ in range(n_pairs)]
    return [
        " ".join(perm)
        for perm in permutations + [[b, a, *rest] for a, b, *rest in permutations]
    ]
