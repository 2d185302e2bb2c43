import random
from fractions import Fraction
from itertools import combinations

import pytest

from forecourt.llm import queries
from forecourt.llm.components import connected_components
from forecourt.llm.jaccard_join import JaccardJoin, find_optimal_size_boundary
from forecourt.llm.workspace import Workspace
from forecourt.runtime import create_small_df
from tests.llm.corpus import (
    collect_by_id,
    documents,
    replace_words,
    make_documents_with_conflicting_columns,
    generate_text,
)


def build_shingle_set(text, width=5):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_jaccard_join(texts, threshold=Fraction(4, 5), width=5):
    """Return each document's shingle count, connected component ID and link count."""
    shingle_sets = {
        doc_id: build_shingle_set(text, width) for doc_id, text in texts.items()
    }
    component, n_links = {doc_id: doc_id for doc_id in shingle_sets}, dict.fromkeys(
        shingle_sets, 0
    )
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            n_links[a] += 1
            n_links[b] += 1
            low, high = sorted((component[a], component[b]))
            component = {
                doc_id: low if root == high else root
                for doc_id, root in component.items()
            }
    return {
        doc_id: (len(shingle_sets[doc_id]), component[doc_id], n_links[doc_id])
        for doc_id in shingle_sets
    }


def results(result_df):
    return {doc_id: row[1:] for doc_id, row in collect_by_id(result_df).items()}


def make_mixed_texts():
    rng = random.Random(3)
    nine_words = generate_text("nine", 9).split()
    chain = generate_text("chain", 200).split()
    base = generate_text("base", 90)
    texts = [None, "", " \t\n", "One", "oNE\n", "É", "é", "a b c", "a b c d", "a b c"]
    texts += [
        " ".join(nine_words),
        " ".join(nine_words[:8]),
        " ".join(nine_words[:7]),
        "la " * 900,
        "la " * 5,
    ]
    texts += [" ".join(chain[start : start + 50]) for start in range(0, 100, 4)]
    texts += [
        replace_words(base, rng.sample(range(90), rng.randint(0, 3))) for _ in range(70)
    ]
    texts += [
        generate_text("long", 40_000),
        replace_words(generate_text("long", 40_000), range(0, 40_000, 60)),
    ]
    texts += [f"{generate_text('banner', 12)} {generate_text(i, i)}" for i in range(12)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "join", [JaccardJoin(), JaccardJoin(boundary=50, block_sets=16)]
)
def test_components_and_links_match_brute_force(spark, join):
    texts = make_mixed_texts()
    assert results(join.find(documents(spark, texts))) == brute_force_jaccard_join(
        dict(enumerate(texts))
    )


def test_skipping_tiles_without_link_counts_preserves_components(spark):
    texts = make_mixed_texts()
    result_df = JaccardJoin(boundary=100, block_sets=4).find(
        documents(spark, texts), count_links=False
    )
    expected = brute_force_jaccard_join(dict(enumerate(texts)))
    assert results(result_df) == {doc_id: row[:2] for doc_id, row in expected.items()}


def test_handles_sets_below_subset_size_and_pairs_across_size_boundary(spark):
    rng = random.Random(5)
    vocabulary = generate_text("few", 22).split()
    texts = [" ".join(rng.sample(vocabulary, rng.randint(1, 20))) for _ in range(150)]
    join = JaccardJoin(Fraction(2, 3), width=1, subset_size=3, boundary=14)
    expected = brute_force_jaccard_join(
        dict(enumerate(texts)), join.threshold, join.width
    )
    assert results(join.find(documents(spark, texts))) == expected


def test_handles_skew_from_heavily_duplicated_text(spark, no_broadcast):
    base = generate_text("hot", 60)
    texts = [replace_words(base, [59])] + [
        base if i % 3 == 0 else generate_text(i, 8) for i in range(12_000)
    ]
    actual = results(JaccardJoin().find(documents(spark, texts)))
    assert actual[0] == actual[1] == actual[11_998] == (56, 0, 4000)
    assert sum(row[2] > 0 for row in actual.values()) == 4001


def test_size_boundary_minimizes_total_cost():
    assert find_optimal_size_boundary({4: -5, 8: 2, 16: -3, 32: 50}) == 17
    assert find_optimal_size_boundary({4: 1}) == find_optimal_size_boundary({}) == 1


def test_remove_keeps_one_document_per_component(spark):
    base = generate_text("base", 80)
    rows = [
        (7, base),
        (7, base),
        (-2, replace_words(base, [0])),
        (3, None),
        (4, None),
        (None, base),
    ]
    docs = make_documents_with_conflicting_columns(spark, rows)
    deduped_df = JaccardJoin().remove(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(collect_by_id(deduped_df)) == [-2, 3, 4]


def test_handles_empty_input(spark):
    assert JaccardJoin().find(documents(spark, [])).collect() == []


def test_randomly_ordered_path_forms_one_component(spark):
    nodes = random.Random(1).sample(range(60), 60)
    edges_df = create_small_df(
        spark, [*zip(nodes, nodes[1:]), (70, 71), (72, 72)], "a long, b long"
    )
    with Workspace(spark, "test") as workspace:
        roots = dict(connected_components(edges_df, workspace).collect())
    assert roots == dict.fromkeys(range(1, 60), 0) | {71: 70}


def test_query_matches_brute_force(spark, medium_dir):
    texts = dict(
        queries.read_table(spark, medium_dir, "documents")["doc_id", "text"].collect()
    )
    assert results(queries.jaccard_join(spark, medium_dir)) == brute_force_jaccard_join(
        texts
    )
