import logging
import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ludolake.llm import jaccard, jobs
from ludolake.llm.jaccard import JaccardJoin
from ludolake.llm.token_groups import TokenGroups, link_tile
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_random_text, read_texts


def brute_force_components(
    texts: list, shingle_size: int, threshold_percent: int
) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id) by comparing all pairs that share a shingle."""
    shingle_sets, postings = [], defaultdict(list)
    for doc_id, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
        for shingle in shingle_sets[-1]:
            postings[shingle].append(doc_id)
    labels = list(range(len(texts)))
    for a, b in {
        pair
        for ids in set(map(tuple, postings.values()))
        for pair in combinations(ids, 2)
    }:
        if 100 * len(shingle_sets[a] & shingle_sets[b]) >= threshold_percent * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(labels)
    ]


def collect_components(result) -> list[tuple]:
    return sorted(
        map(tuple, result.select("doc_id", "n_shingles", "component_id").collect())
    )


def make_near_duplicates() -> list[str]:
    """Generate near-duplicate clusters by repeatedly mutating texts that share a passage.

    Many pairs fall close to the similarity threshold.
    """
    rng, texts = random.Random(7), []
    for cluster_id in range(12):
        members = [
            f"{make_random_text(0, 25)} {make_random_text(cluster_id + 1, rng.choice([2, 30, 90]))}".split()
        ]
        for _ in range(40):
            words = list(rng.choice(members))
            pos = rng.randrange(len(words))
            words[pos : pos + rng.choice([0, 1, 3])] = rng.choices(
                "xyz", k=rng.choice([0, 1, 2])
            )
            members.append(words)
        texts += map(" ".join, members)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (1, 97)])
def test_components_match_brute_force(spark, size, percent):
    long_text = make_random_text(99, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A",
        "É",
        "é",
        "a b",
        "b a",
        long_text,
        f"{long_text} end",
        *make_near_duplicates(),
    ]
    name_collision_df = documents(spark, texts).withColumns(
        {"tokens": F.lit(1), "digest": F.lit(2)}
    )

    result = JaccardJoin(size, percent).classes(name_collision_df)

    assert collect_components(result) == brute_force_components(texts, size, percent)


def test_similarity_threshold_is_inclusive(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_BROADCAST_IDS", 0)
    first, second = (make_random_text(seed, 100).split() for seed in (1, 2))
    texts = [" ".join(words) for words in (first, first[:85], second, second[:84])]

    result = JaccardJoin(1, 85).classes(documents(spark, texts))

    assert collect_components(result) == [
        (0, 100, 0),
        (1, 85, 0),
        (2, 100, 2),
        (3, 84, 3),
    ]


def make_low_similarity_variants(num_variants: int, num_edits: int = 2) -> list[str]:
    """Generate distinct variants of one text by replacing words. Few pairs are 85% similar."""
    rng = random.Random(num_variants)
    words = make_random_text(1, 100).split()
    texts = {}
    while len(texts) < num_variants:
        positions = rng.sample(range(100), num_edits)
        texts[
            " ".join(
                "w" if pos in positions else word for pos, word in enumerate(words)
            )
        ] = None
    return list(texts)


def make_shingle_sets(texts: list[str]) -> pa.Table:
    """Build one singleton component per text, with random shingle IDs ordered rarest first."""
    shingle_sets = [
        set(zip(*(text.split()[offset:] for offset in range(4)))) for text in texts
    ]
    doc_freq = Counter(shingle for shingles in shingle_sets for shingle in shingles)
    shingle_ids = dict(
        zip(sorted(doc_freq), random.Random(0).sample(range(10**9), len(doc_freq)))
    )
    rows = [
        {"set_id": set_id, "component": set_id, "n_shingles": len(shingles)}
        | {
            "tokens": [
                token
                for _, token in sorted(
                    (doc_freq[shingle], shingle_ids[shingle]) for shingle in shingles
                )
            ]
        }
        for set_id, shingles in enumerate(shingle_sets)
    ]
    return pa.Table.from_pylist(rows).sort_by("n_shingles")


def test_high_similarity_cluster_is_resolved_before_neighbour_search(
    spark, monkeypatch
):
    counts = []
    original_neighbours = TokenGroups.neighbours
    monkeypatch.setattr(
        TokenGroups,
        "neighbours",
        lambda self, grouped: counts.append(grouped.count())
        or original_neighbours(self, grouped),
    )
    cluster_df = documents(
        spark, [f"{make_random_text(1, 200)} edit{i}" for i in range(3000)]
    )

    assert JaccardJoin().classes(cluster_df).filter("component_id = 0").count() == 3000
    assert counts == [0]


def run_grouped_search(spark, search: TokenGroups, texts: list[str]):
    empty_components = spark.createDataFrame([], "node long, component long")
    return search.grouped(
        spark.createDataFrame(make_shingle_sets(texts)), empty_components
    )


@pytest.mark.parametrize(("copies", "edits"), [(250, 2), (4000, 2), (4000, 6)])
def test_low_similarity_variants_have_bounded_group_and_neighbour_counts(
    spark, copies, edits
):
    grouped = run_grouped_search(
        spark, TokenGroups(85), make_low_similarity_variants(copies, edits)
    )

    assert (
        grouped.count() == copies and grouped.select("group").distinct().count() <= 16
    )
    assert TokenGroups(85).neighbours(grouped).count() < 3 * copies


def test_shared_boilerplate_does_not_group_unrelated_texts(spark):
    texts = [
        f"{make_random_text(0, 60)} {make_random_text(1 + n // 2, 40)}"
        for n in range(400)
    ]

    grouped = run_grouped_search(spark, TokenGroups(85, tile_tokens=2000), texts)

    assert grouped.select("group").distinct().count() == 200


def test_comparisons_scale_near_linearly_for_low_similarity_variants():
    small_cost_per_set, large_cost_per_set = (
        link_tile(make_shingle_sets(make_low_similarity_variants(n)), 85)[1] / n
        for n in (500, 4000)
    )

    # Quadratic scaling would need eight times as many comparisons per set.
    assert large_cost_per_set < 1.5 * small_cost_per_set


def test_multi_tile_cluster_merges_in_passes_without_losing_edges(spark, caplog):
    texts = make_low_similarity_variants(500)

    with caplog.at_level(logging.INFO, "ludolake.llm.token_groups"):
        result = JaccardJoin(4, 85, tile_tokens=10_000).classes(documents(spark, texts))

    expected = brute_force_components(texts, 4, 85)
    assert collect_components(result) == expected
    assert len({component for _, _, component in expected}) == 41
    assert "Pass 1" in caplog.text


def test_deduplication_keeps_one_row_per_component(spark):
    text = make_random_text(1, 100)
    other_text = make_random_text(2, 100)
    texts = [text, text, f"{text} more", other_text, "short", None, None, None, text]
    df = documents(spark, texts, ids=[3, 3, 4, 5, 5, 6, 7, 7, None])
    df = df.withColumns(dict.fromkeys(["stays", "row.x"], F.lit("x")))

    deduplicated = JaccardJoin().keep_one_of_each(df).orderBy("doc_id").collect()

    expected = [(None, text), (3, text), (5, other_text), (6, None), (7, None)]
    assert list(map(tuple, deduplicated)) == [(*row, "x", "x") for row in expected]


def test_near_duplicate_job(spark, sample_dir):
    expected = brute_force_components(read_texts(sample_dir), 4, 85)

    assert (
        collect_components(jobs.near_duplicate_classes(spark, sample_dir)) == expected
    )
