"""Check chaining and alignment against brute force, and passage deduplication on synthetic documents."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest

from tallyhouse.llm import leftovers
from tallyhouse.llm.batches import hash_words
from tallyhouse.llm.chaining import GAP_COST, Match, align_chain, find_collinear_chains
from tallyhouse.llm.contexts import COARSE_WORD_DTYPE, Contexts, MatchThresholds
from tallyhouse.llm.crowds import pack_runs
from tallyhouse.llm.passages import remove_duplicate_passages
from tallyhouse.llm.seeding import Kmers
from tallyhouse.session import session_settings
from tests.helpers import assert_rows_equal
from tests.llm import plain
from tests.llm.texts import (
    NO_BROADCAST_CONF,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
    make_rows_with_edge_cases,
    words,
)


def gap_cost(a, b):
    gaps = (b.start - a.end, b.source_start - a.source_end)
    return GAP_COST * sum(gaps) if min(gaps) >= 0 else float("inf")


@pytest.mark.parametrize("seed", range(20))
def test_first_chain_is_optimal_and_chains_cover_all_matches(seed):
    rng = random.Random(seed)
    matches = sorted(
        Match(*rng.sample(range(400), 2), rng.randint(1, 30)) for _ in range(60)
    )
    best_scores = []
    for match in matches:
        best_scores.append(
            match.length
            + max(
                [
                    0,
                    *(
                        score - gap_cost(a, match)
                        for a, score in zip(matches, best_scores, strict=False)
                    ),
                ]
            )
        )
    chains = [[matches[i] for i in chain] for chain in find_collinear_chains(matches)]
    score = sum(match.length for match in chains[0]) - sum(
        gap_cost(*pair) for pair in pairwise(chains[0])
    )
    assert score == pytest.approx(max(best_scores))
    assert sorted(match for chain in chains for match in chain) == matches


@pytest.mark.parametrize("seed", range(20))
def test_gap_edit_count_equals_edit_distance(seed):
    rng = random.Random(seed)
    query_gap, source_gap = (rng.choices("abc", k=rng.randint(0, 18)) for _ in range(2))
    head, tail = words(1, 60), words(2, 60)
    chain = [Match(0, 0, 60), Match(60 + len(query_gap), 60 + len(source_gap), 60)]
    (passage,) = align_chain(
        head + query_gap + tail, head + source_gap + tail, chain, 50, 0.8
    )
    assert passage.edits == plain.edit_distance(query_gap, source_gap)


@pytest.mark.parametrize(("unchanged", "end"), [(4, 60), (5, 66)])
def test_alignment_extends_past_edit_only_with_enough_matching_words(unchanged, end):
    query, source = (
        [*words(1, 60), word, *words(2, unchanged), *[word] * 20]
        for word in ("own", "source")
    )
    assert [
        passage.end
        for passage in align_chain(query, source, [Match(0, 0, 55)], 50, 0.8)
    ] == [end]


def test_removes_exact_duplicates_of_at_least_fifty_words_and_keeps_first_occurrence(
    spark,
):
    rows, expected = [], []
    for doc_id in range(300):
        length = [49, 50, 51, 400][doc_id % 4]
        before = generate_text(1000 + doc_id, 1 + doc_id % 70, "äöü€😀")
        after = generate_text(2000 + doc_id, 1 + doc_id % 11)
        rows.append((doc_id, f"{before} {generate_text(doc_id % 40, length)}\n{after}"))
        expected.append(
            (doc_id, f"{before} \n{after}")
            if doc_id >= 40 and length >= 50
            else rows[-1]
        )
    with session_settings(spark, NO_BROADCAST_CONF):
        assert_rows_equal(
            remove_duplicate_passages(create_documents_df(spark, rows)).select(
                "doc_id", "text"
            ),
            expected,
        )


def test_removes_edited_and_reordered_passages_and_keeps_text_between(spark):
    source = words(1, 400)
    edited = [
        *source[:40],
        "changed",
        *source[41:80],
        "two",
        "more",
        *source[80:120],
        *source[123:160],
    ]
    texts = [
        source,
        edited,
        [*source[300:], "own", *source[:100]],
        [*source[:150], *words(2, 40), *source[190:]],
    ]
    docs = create_documents_df(
        spark, enumerate(" ".join(text).title() for text in texts)
    )
    deduplicated = remove_duplicate_passages(docs).select(
        "doc_id", "text", "passages.n_words", "passages.identity"
    )
    expected = [(1, "", [159], [0.9625]), (2, " Own ", [100, 100], [1.0, 1.0])]
    assert_rows_equal(
        deduplicated.filter("doc_id > 0"),
        [*expected, (3, f" {generate_text(2, 40).title()} ", [150, 210], [1.0, 1.0])],
    )


def changed(passage, positions):
    # Synthetic edits: substitute the words at the given positions.
    return [
        f"{word}{position}" if position in positions else word
        for position, word in enumerate(passage)
    ]


def assert_valid_passages(texts, passages_by_doc):
    for doc_id, passages in passages_by_doc.items():
        for passage in passages:
            query = texts[doc_id][passage.start : passage.end].split()
            source = texts[passage.source_id][
                passage.source_start : passage.source_end
            ].split()
            assert passage.source_id < doc_id
            assert len(query) == passage.n_words >= 50
            assert 5 * plain.edit_distance(query, source) <= max(
                len(query), len(source)
            )


def test_finds_copies_down_to_min_identity_regardless_of_edit_distribution(spark):
    rng = random.Random(3)
    mutations = {
        "every tenth": lambda source: changed(source[:60], range(5, 60, 10)),
        "every eighth": lambda source: changed(source, range(4, 300, 8)),
        "9 of 60": lambda source: changed(source[:60], rng.sample(range(1, 59), 9)),
        "12 of 60": lambda source: changed(source[:60], rng.sample(range(1, 59), 12)),
        "every fifth": lambda source: changed(source[:50], range(2, 50, 5)),
        "left out": lambda source: [
            word for position, word in enumerate(source[:65]) if position % 5 != 2
        ],
        "put in": lambda source: " ".join(
            word + " new" * (n % 4 == 1) for n, word in enumerate(source[:40])
        ).split(),
        "too many": lambda source: changed(source[:50], rng.sample(range(1, 49), 11)),
    }
    cases = [(kind, words(i, 300)) for i, kind in enumerate([*mutations] * 40)]
    texts = [
        " ".join(text)
        for kind, source in cases
        for text in (source, ["own", *mutations[kind](source), "own"])
    ]
    passages_by_doc = dict(
        remove_duplicate_passages(create_documents_df(spark, enumerate(texts)))
        .select("doc_id", "passages")
        .collect()
    )
    counts = Counter(
        kind for i, (kind, _) in enumerate(cases) if passages_by_doc[2 * i + 1]
    )
    assert dict(counts) == {kind: 40 for kind in mutations if kind != "too many"}
    assert all(a.end >= b.start for a, b in pairwise(passages_by_doc[3]))
    assert (
        len(texts[3][passages_by_doc[3][0].start : passages_by_doc[3][-1].end].split())
        >= 296
    )
    assert_valid_passages(texts, passages_by_doc)


def test_finds_edited_duplicate_despite_many_earlier_fragments(spark, monkeypatch):
    monkeypatch.setattr("tallyhouse.llm.leftovers._TILE_SIDE", defaultdict(lambda: 8))
    passage = words(1, 60)
    fragments = [
        [f"before{n}", *(passage[15:] if n % 2 else passage[:45]), f"after{n}"]
        for n in range(60)
    ]
    texts = [
        *fragments,
        [*words(2, 70), *passage, "second"],
        ["third", *changed(passage, [30]), *words(3, 70)],
    ]
    with session_settings(spark, NO_BROADCAST_CONF):
        deduplicated = remove_duplicate_passages(
            create_documents_df(spark, enumerate(map(" ".join, texts)))
        )
    matched = deduplicated.filter("size(passages) > 0").select(
        "doc_id", "text", "passages.source_id", "passages.identity"
    )
    assert_rows_equal(matched, [(61, f"third  {generate_text(3, 70)}", [60], [0.9833])])


@pytest.fixture
def screened(monkeypatch):
    """Record the members of every tile in the coarse screening pass, once per tile."""
    original_tiles, members = leftovers._tiles, []

    def record_tile_members(selected, texts, word_dtype, thresholds):
        if word_dtype == COARSE_WORD_DTYPE:
            members.extend(selected.collect())
        return original_tiles(selected, texts, word_dtype, thresholds)

    monkeypatch.setattr(leftovers, "_tiles", record_tile_members)
    return members


@pytest.mark.parametrize("wave_bytes", [2**28, 2**19])
def test_removes_duplicates_around_common_line_without_all_pairs_comparison(
    spark, monkeypatch, screened, wave_bytes
):
    monkeypatch.setattr(leftovers, "_TILE_SIDE", defaultdict(lambda: 8))
    monkeypatch.setattr(leftovers, "_LEAST_WAVE_BYTES", wave_bytes)
    line = words(0, 14)
    texts = [[*words(1000 + i, 40), *line, *words(2000 + i, 40)] for i in range(200)]
    # Every 4-gram outside the common line contains an edit.
    texts += [
        changed(texts[20][4:54], range(3, 36, 4)),
        changed(texts[90][40:90], range(14, 50, 4)),
        changed(texts[199][24:74], [*range(3, 16, 4), *range(30, 50, 4)]),
    ]
    with session_settings(spark, NO_BROADCAST_CONF):
        deduplicated = remove_duplicate_passages(
            create_documents_df(spark, enumerate(map(" ".join, texts)))
        )
    matched = deduplicated.filter("size(passages) > 0").select(
        "doc_id", "text", "passages.source_id"
    )
    assert_rows_equal(matched, [(200, "", [20]), (201, "", [90]), (202, "", [199])])
    assert len(screened) < len(texts)


def test_screens_original_instead_of_its_exact_copies(spark, screened):
    source = words(1, 300)
    texts = [source] * 30 + [changed(source[100:150], range(2, 50, 5))]
    deduplicated = remove_duplicate_passages(
        create_documents_df(spark, enumerate(map(" ".join, texts)))
    )
    assert_rows_equal(
        deduplicated.filter("doc_id > 0").select("text", "passages.source_id"),
        [("", [0])] * 30,
    )
    assert {member.doc for member in screened} == {0, 30}


def test_common_line_fragments_do_not_trigger_screening_at_every_position(
    spark, screened
):
    line = words(0, 14)
    texts = [["stray", *line[position : position + 4]] for position in range(1, 11)]
    texts += [[*words(1000 + i, 40), *line, *words(2000 + i, 40)] for i in range(30)]
    texts.append(changed(texts[20][42:92], [2, *range(14, 48, 4)]))
    deduplicated = remove_duplicate_passages(
        create_documents_df(spark, enumerate(map(" ".join, texts)))
    )
    assert_rows_equal(
        deduplicated.filter("size(passages) > 0").select(
            "doc_id", "text", "passages.source_id"
        ),
        [(40, "", [20])],
    )
    source_positions = {
        position
        for member in screened
        if member.doc == 25 and not member.seeks
        for position in member.places
    }
    assert source_positions == {40, 45}


def test_exact_copies_are_excluded_from_seed_buckets():
    text = generate_text(1, 300)
    ids = list(range(100))
    span_type = pa.struct(
        {"start": pa.int32(), "end": pa.int32(), "unchanged": pa.bool_()}
    )
    removed_spans = pa.array([[]] + [[(0, len(text), True)]] * 99, pa.list_(span_type))
    batch = pa.record_batch(
        {"doc": ids, "rank": ids, "text": [text] * 100, "cuts": removed_spans}
    )
    packs = leftovers._pack_occurrences(
        MatchThresholds(50, 0.8), range(1), [batch[:50], batch[50:]]
    )
    assert [pack["size"].to_pylist() for pack in packs] == [[297], []]


def measure_peak_memory_mb(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()


def test_packing_runs_for_frequent_seed_uses_bounded_memory():
    occurrences = [
        [{"member": n, "seed": 7, "rank": n, "seeks": False, "first": 100, "last": 100}]
        * 8
        for n in range(1000)
    ]
    batch = pa.record_batch(
        {"text": [generate_text(1, 204)] * 1000, "wanted": occurrences}
    )
    packs = pack_runs(MatchThresholds(50, 0.8), range(8), [batch])
    n_runs, peak_mb = measure_peak_memory_mb(
        lambda: sum(sum(pack["size"].to_pylist()) for pack in packs)
    )
    assert n_runs == 8000 * 202
    assert peak_mb < 64


def test_screening_one_query_against_full_tile_uses_bounded_memory():
    contexts = [random.Random(seed).randbytes(204) for seed in [*range(4096), 77]]
    members = [
        {"rank": n, "seeks": n == 4096, "places": [100], "context": c}
        for n, c in enumerate(contexts)
    ]
    paired, peak_mb = measure_peak_memory_mb(
        Contexts(
            pa.array([members]), COARSE_WORD_DTYPE, MatchThresholds(50, 0.8)
        ).with_partner
    )
    assert paired.nonzero()[0].tolist() == [77, 4096]
    assert peak_mb < 40


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_context_shuffle_waves_are_bounded_by_corpus_size_and_cleaned_up(
    spark, monkeypatch
):
    sources = [words(i, 4000) for i in range(4)]
    copies = [
        ["before", *changed(source[500:550], range(2, 50, 5)), "after"]
        for source in sources
    ]
    texts = [" ".join(text) for text in sources + copies]
    original_tiles, wave_sizes = leftovers._tiles, []

    def record_wave_size(*args):
        wave = original_tiles(*args)
        wave_sizes.append(
            sum(
                len(member.context)
                for tile in wave.select("*").collect()
                for member in tile.members
            )
        )
        return wave

    monkeypatch.setattr(leftovers, "_tiles", record_wave_size)
    monkeypatch.setattr(leftovers, "_LEAST_WAVE_BYTES", 1, raising=False)
    files_before = list_shuffle_files(spark)
    deduplicated = remove_duplicate_passages(
        create_documents_df(spark, enumerate(texts))
    )
    assert max(wave_sizes) < sum(map(len, texts)) < sum(wave_sizes)
    assert list_shuffle_files(spark) <= files_before
    assert_rows_equal(
        deduplicated.select("doc_id", "text"),
        list(enumerate(texts[:4] + ["before  after"] * 4)),
    )


@pytest.mark.parametrize(
    ("held", "paired"), [(20, False), (38, False), (40, True), (60, True)]
)
def test_repeated_word_passes_screening_only_with_enough_source_occurrences(
    held, paired
):
    def make_member(rank, run_length, filler):
        context = bytes([7] * run_length + [filler] * (104 - run_length))
        return {"rank": rank, "seeks": rank > 0, "places": [0], "context": context}

    tile = pa.array([[make_member(0, held, 8), make_member(1, 60, 9)]])
    assert Contexts(
        tile, COARSE_WORD_DTYPE, MatchThresholds(50, 0.8)
    ).with_partner().tolist() == [paired, paired]


def test_finds_duplicate_whose_seeds_first_occur_in_fragments(spark):
    passage = words(1, 60)
    fragments = [passage[:45], passage[15:]]
    texts = [
        *fragments,
        [*words(2, 70), *passage, "second"],
        ["third", *passage, *words(3, 70)],
    ]
    deduplicated = remove_duplicate_passages(
        create_documents_df(spark, enumerate(map(" ".join, texts)))
    )
    matched = deduplicated.filter("size(passages) > 0").select(
        "doc_id", "text", "passages.source_id", "passages.n_words"
    )
    assert_rows_equal(matched, [(3, f"third  {generate_text(3, 70)}", [2], [60])])


def test_passages_cover_every_window_seen_in_earlier_documents(spark):
    rng = random.Random(5)
    sentences = [words(i, rng.randint(9, 30)) for i in range(7)]
    texts = [
        " ".join(word for sentence in rng.choices(sentences, k=9) for word in sentence)
        for _ in range(80)
    ]
    passages_by_doc = dict(
        remove_duplicate_passages(create_documents_df(spark, enumerate(texts)))
        .select("doc_id", "passages")
        .collect()
    )
    seen_windows, n_duplicates = set(), 0
    for doc_id, text in enumerate(texts):
        covered_offsets = {
            offset
            for passage in passages_by_doc[doc_id]
            for offset in range(passage.start, passage.end + 1)
        }
        spans = [match.span() for match in re.finditer(r"\S+", text)]
        windows = [
            range(first[0], last[1])
            for first, last in zip(spans, spans[49:], strict=False)
        ]
        duplicates = [
            window
            for window in windows
            if text[window.start : window.stop] in seen_windows
        ]
        assert all(covered_offsets.issuperset(window) for window in duplicates)
        seen_windows.update(text[window.start : window.stop] for window in windows)
        n_duplicates += len(duplicates)
    assert n_duplicates > 1000


@pytest.mark.parametrize("period", [1, 2, 3, 7])
def test_periodic_text_yields_one_minimizer_per_window(period):
    text = " ".join(words(1, period) * (1600 // period))
    assert len(Kmers.of(hash_words(pa.array([text])), 8).minimizers(16).places) in (
        99,
        100,
    )


def test_edge_case_rows_are_deduplicated_only_against_earlier_ids(spark):
    rows = make_rows_with_edge_cases([generate_text(1, 80), "la " * 3000])
    copies = [
        (None, generate_text(1, 80)),
        (9500, generate_text(9003, 30_000)),
        (9501, "la " * 3000),
    ]
    docs = create_documents_df(spark, rows + copies)
    deduplicated = remove_duplicate_passages(docs)
    assert_rows_equal(
        deduplicated.select("doc_id", "text"),
        [*rows, (None, ""), (9500, ""), (9501, " ")],
    )
    assert_extra_columns_preserved(deduplicated, docs)
    assert remove_duplicate_passages(create_documents_df(spark, [])).isEmpty()
