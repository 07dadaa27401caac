"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re

from tests.support import create_df

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "doc",
    "variant",
    "node",
    "edges",
    "key",
    "size",
    "row",
    "_found",
    "_FOUND_doc",
    "a.b",
]


def generate_text(seed, num_words):
    """Generate random words. Texts from different seeds share no long word sequence."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeéñ字", k=rng.randint(2, 7))) for _ in range(num_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_conflicting_columns(df):
    """Add each of ``CONFLICTING_COLUMNS`` to ``df`` with the constant value 7."""
    return df.selectExpr("*", *[f"7 AS `{name}`" for name in CONFLICTING_COLUMNS])


def documents(spark, rows):
    """Create a ``(doc_id, text)`` DataFrame with the conflicting columns added."""
    return with_conflicting_columns(create_df(spark, rows, "doc_id long, text string"))


def records(df):
    """Collect the rows as dicts, asserting that any conflicting columns are unchanged."""
    rows = df.toArrow().to_pylist()
    if CONFLICTING_COLUMNS[0] in df.columns:
        assert all(row[name] == 7 for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def reference_components(node_ids, edges):
    """Map each node to the smallest id in its connected component."""
    component_ids = {node: node for node in node_ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def find_consecutive_spans(positions):
    """Return the maximal runs of consecutive integers in ``positions`` as half-open spans."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]
