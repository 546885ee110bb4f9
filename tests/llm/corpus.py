"""Synthetic documents and plain Python reference implementations of the corpus operators."""

import random
import re
from collections import Counter, namedtuple
from functools import cache
from itertools import combinations, groupby

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql.functions import length, lit

from tastegrid.llm.long_runs import PART_BYTES
from tests.helpers import assert_same_rows, collect_rows

Document = namedtuple("Document", "doc_id text lang source", defaults=["en", "web"])

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score lang_pred sketch size target taken row queue position epoch identity key node component component_id "
    "n_shingles digest holder doc content start spans kept n_bytes labels matches n_words n_tokens token_ids "
    "decoded statistics document count rank _salt _range"
).split()

_SYLLABLES = {
    "en": "th er an ing ou st wh ly".split(),
    "de": "sch ung ei keit ü pf tz ach".split(),
}


def generate_text(seed, num_words, lang="en"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text, num_replacements, seed):
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    Document(1, None),
    Document(2, ""),
    Document(3, " \t\r\n "),
    Document(4, "12 34 !!", None, None),
    Document(5, "One"),
    Document(6, "oNE\n", "de", ""),
    Document(7, generate_text(1, 120), "en", "books"),
    Document(7, generate_text(1, 120), "en", "books"),
    Document(7, generate_text(2, 90, "de"), "de", "books"),
    Document(None, generate_text(3, 80)),
    Document(None, generate_text(4, 80), None, None),
    Document(-(2**62), "Ünï\x00code ▁ 漢字 😀 x <s> <|endoftext|> " * 12, "de", "Ünï"),
    Document(2**62 + 1, generate_text(5, 150_000)),
    Document(8, "a" * 5000),
]


def documents(spark, rows, clashing=False):
    schema = pa.schema(
        {
            name: pa.int64() if name == "doc_id" else pa.string()
            for name in Document._fields
        }
    )
    table = pa.Table.from_pylist([Document(*row)._asdict() for row in rows], schema)
    docs = spark.createDataFrame(table)
    docs = docs.coalesce(3).withColumn("n_chars", length("text").cast("long"))
    return (
        docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})
        if clashing
        else docs
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text, width=5):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def get_component_ids(ids, has_edge):
    """Return the minimum id in each row's connected component, with edges defined by ``has_edge(i, j)``."""
    labels = list(range(len(ids)))
    for i, j in combinations(range(len(ids)), 2):
        if labels[i] != labels[j] and has_edge(i, j):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    return [
        min(
            (
                id_
                for id_, other in zip(ids, labels)
                if other == label and id_ is not None
            ),
            default=None,
        )
        for label in labels
    ]


def find_repeated_spans(texts, window):
    """Return each text's maximal byte spans covered by windows that occur more than once in the corpus."""
    blobs = [(text or "").encode() for text in texts]
    counts = Counter(
        blob[start : start + window]
        for blob in blobs
        for start in range(len(blob) - window + 1)
    )
    spans = []
    for blob in blobs:
        covered = bytearray(len(blob))
        for start in range(len(blob) - window + 1):
            if counts[blob[start : start + window]] > 1:
                covered[start : start + window] = b"\1" * window
        runs = (
            list(offsets)
            for is_covered, offsets in groupby(range(len(blob)), covered.__getitem__)
            if is_covered
        )
        spans.append([(run[0], run[-1] + 1) for run in runs])
    return spans


@cache
def _get_piece_ids(vocabulary):
    surfaces = vocabulary.surfaces.to_binary().tolist()
    return {
        surfaces[piece]: piece
        for piece in sorted(range(len(surfaces)), key=vocabulary.scores.__getitem__)
    }


def enumerate_segmentations(vocabulary, blob):
    """Return every segmentation of the bytes into vocabulary pieces."""
    ids = _get_piece_ids(vocabulary)
    prefix_sizes = [size for size in range(1, len(blob) + 1) if blob[:size] in ids]
    paths = [
        [ids[blob[:size]], *rest]
        for size in prefix_sizes
        for rest in enumerate_segmentations(vocabulary, blob[size:])
    ]
    return paths if blob else [[]]


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` has the same rows as the DuckDB query, comparing only the query's columns."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql)
        assert_same_rows(
            collect_rows(df.select(*expected.columns)), expected.fetchall()
        )


def uses_python_udf(df):
    return re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
    )


def make_long_word_texts():
    """Generate texts with long words that end before, at and after a ``PART_BYTES`` boundary."""
    dna_sequence = "".join(random.Random(0).choices("acgt", k=3 * PART_BYTES))
    sizes = [
        PART_BYTES * num_parts + offset
        for num_parts in (1, 2)
        for offset in (-2, -1, 0, 1, 5)
    ]
    periodic = [
        "-" * 1500,
        " " * 1300,
        "ство" * 300,
        f"before {'international' * 130} after",
    ]
    return [*("a" * size for size in sizes), *periodic, dna_sequence]


def compute_reference_score(vocabulary, data, piece_scores, ufunc):
    """Reduce the scores of all segmentations of ``data`` with ``ufunc``, using a simple forward pass."""
    ids = _get_piece_ids(vocabulary)
    prefix_scores = [np.zeros(piece_scores.shape[1:])]
    for end in range(1, len(data) + 1):
        starts = [
            start
            for start in range(max(0, end - vocabulary.longest), end)
            if data[start:end] in ids
        ]
        prefix_scores.append(
            ufunc.reduce(
                [
                    prefix_scores[start] + piece_scores[ids[data[start:end]]]
                    for start in starts
                ]
            )
        )
    return prefix_scores[-1]
